"""Text-corpus preparation for language-model training: scoring, counting, deduplication,
decontamination, packing, archiving, sharding and vector search, each as a Spark job."""
