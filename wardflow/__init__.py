"""wardflow: emergency-department warehouse jobs on Apache Spark.

Turns an i2b2-style star schema of patients, visits and coded observations into study-ready
tables: cohort selection with an attrition funnel, wide encounter tables, diagnosis, billing,
department-stay and procedure tables, data-quality reports, streaming curation, and a
gradient-boosted fever classifier - all as distributed DataFrame, SQL and MLlib jobs.
"""

__version__ = "0.1.0"
