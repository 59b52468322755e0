"""Column specifications of the study tables: selectors, values and decoding labels.

These are the parameters of the generic operators (:mod:`wardflow.operators.pivot`,
:mod:`wardflow.operators.children`), not code paths of their own. ``registry`` is the registry's
code prefix (read from the data, see :func:`~wardflow.sources.warehouse.registry_of`); every
selector that names it is built from the parameter. Text positions are 1-based, as in SQL
``substr``, and follow from the prefixes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.scalars import code_suffix, decode, first_match, round_score
from ..operators.pivot import Attribute


EMERGENCY = "@"  # provider of emergency-department documentation
BILLING = "P21"  # provider of inpatient billing data
ANCHOR = "@"  # modifier of an anchor fact

# Referral source labels, keyed by the code suffix after '<registry>:REFERRAL:'.
REFERRAL_LABELS = {
    "VAP": "Vertragsarzt/Praxis",
    "KVNPIK": "KV-Notfallpraxis am Krankenhaus",
    "KVNDAK": "KV-Notdienst ausserhalb des Krankenhauses",
    "RD": "Rettungsdienst",
    "NA": "Notarzt",
    "KLINV": "Klinik/Verlegung",
    "NPHYS": "Zuweisung nicht durch Arzt",
    "OTH": "Andere",
}

# Means of transport, keyed by the suffix after '<registry>:TRANSPORT'.
TRANSPORT_LABELS = {
    ":1": "KTW",
    ":2": "RTW",
    ":3": "NAW/NEF/ITW",
    ":4": "RTH/ITH",
    ":NA": "Ohne",
    ":OTH": "Andere",
}

# Pupil size and pupil reaction labels, keyed by the code suffix after '<registry>:SPPL:' / ':RPPL:'.
PUPIL_SIZE_LABELS = {"D": "weit", "M": "mittel", "C": "eng", "UNK": "unbekannt"}
PUPIL_REACTION_LABELS = {"B": "prompt", "D": "traege", "A": "keine", "UNK": "unbekannt"}

# Isolation status and isolation reason labels, keyed by the suffix after ':ISOLATION:' / ':ISOREASON:'.
ISOLATION_LABELS = {"ISO": "Isolation", "RISO": "Umkehrisolation", "ISO:NEG": "keine Isolation"}
ISOLATION_REASON_LABELS = {
    "U80": "multiresistenter Keim",
    "A09.9": "Gastroenteritis",
    "A16.9": "Tuberkulose",
    "G03.9": "Meningitis",
    "OTH": "Andere",
}

# Resistant-pathogen columns: (column, pathogen code, labels keyed by the suffix after the code).
PATHOGEN_COLUMNS = (
    ("keime", "AMRO", {":NEG": "keine MRE"}),
    ("keime_mrsa", "MRSA", {"": "MRSA", ":CONF": "MRSA", ":PB": "MRSA", ":SUSP": "V.a. MRSA", ":NEG": "Kein MRSA"}),
    ("keime_3mrgn", "3MRGN", {"": "3MRGN", ":CONF": "3MRGN", ":PB": "3MRGN", ":SUSP": "V.a. 3MRGN"}),
    ("keime_4mrgn", "4MRGN", {":CONF": "4MRGN", ":PB": "4MRGN", ":SUSP": "V.a. 4MRGN"}),
    ("keime_vre", "VRE", {"": "VRE", ":CONF": "VRE", ":PB": "VRE", ":SUSP": "V.a. VRE"}),
    ("keime_andere", "OTH", {"": "Andere MRE", ":CONF": "Andere MRE", ":PB": "Andere MRE", ":SUSP": "V.a. Andere MRE"}),
)

# Diagnostic tests: (column, LOINC code, label stem). Spellings are the registry export's own.
DIAGNOSTIC_TESTS = (
    ("labor", "26436-6", "Labor"),
    ("bga", "18767-4", "BGA"),
    ("urinschnelltest", "50556-0", "Urinschnelltest"),
    ("ekg", "34534-8", "EKG"),
    ("sonographie", "25061-3", "Sonographie"),
    ("echo", "42148-7", "Echokardiographie"),
    ("cct", "24725-4", "cCT"),
    ("ct", "25045-6", "CT"),
    ("traumascan", "46305-9", "Traumascan"),
    ("roengten_wirbelsaeule", "38008-9", "Roengten Wirbelsaeule"),
    ("roentgen_thorax", "30745-4", "Roengten Thorax"),
    ("roentgen_becken", "28561-9", "Roengten Becken"),
    ("roentgen_extremitaet", "37637-6", "Roengten Extremität"),
    ("roentgen_sonstiges", "43468-8", "Roengten sonstiges"),
    ("mrt", "25056-3", "mrt"),
)

# Disposition labels, keyed by the suffix after '<registry>:TRANSFER:' and '<registry>:DISCHARGE:'.
TRANSFER_LABELS = {
    "1": "Aufnahme in Funktionsbereich",
    "2": "Verlegung extern in Funktionsbereich",
    "3": "Aufnahme auf Ueberwachungsstation",
    "4": "Verlegung extern auf Ueberwachungsstation",
    "5": "Aufnahme auf Normalstation",
    "6": "Verlegung extern auf Normalstation",
}
DISCHARGE_LABELS = {
    "1": "Tod",
    "2": "Entlassung gegen aerztlichen Rat",
    "3": "Behandlung durch Pat. abgebrochen",
    "4": "Entlassung nach Hause",
    "5": "Entlassung zu weiterbehandelnden Arzt",
    "6": "kein Arztkontakt",
    "OTH": "Sonstige Entlassung",
}

# Vital signs: (column, LOINC code).
VITAL_SIGNS = (
    ("atemfrequenz", "LOINC:9279-1"),
    ("saettigung", "LOINC:20564-1"),
    ("blutdruck_sys", "LOINC:8480-6"),
    ("herzfrequenz", "LOINC:8867-4"),
    ("kerntemperatur", "LOINC:8329-5"),
    ("schmerzskala", "LOINC:72514-3"),
)

# Glasgow Coma Scale: (column, LOINC code); the total is read as recorded, never summed.
GCS_ITEMS = (
    ("gcs_summe", "LOINC:9269-2"),
    ("gcs_augen", "LOINC:9267-6"),
    ("gcs_verbal", "LOINC:9270-0"),
    ("gcs_motorisch", "LOINC:9268-4"),
)

#: Encounter column blocks, in table order.
ENCOUNTER_BLOCKS = (
    "demographics",
    "presentation",
    "vitals",
    "neurology",
    "infection_control",
    "diagnostics",
    "course",
)


def fact_columns() -> tuple[Column, Column, Column]:
    """The code columns of a fact row: concept, modifier, provider."""
    return F.col("concept_cd"), F.col("modifier_cd"), F.col("provider_id")


def _prefixed(prefix: str, labels: dict[str, str]) -> dict[str, str]:
    return {prefix + k: v for k, v in labels.items()}


@dataclass(frozen=True)
class Catalog:
    """All column specifications for one registry prefix."""

    registry: str

    def code(self, name: str) -> str:
        return f"{self.registry}:{name}"

    # -- encounter table -------------------------------------------------------------------------

    def demographics(self) -> list[Attribute]:
        concept, modifier, provider = fact_columns()
        at_emergency = provider == EMERGENCY
        text = F.col("tval_char")
        return [
            Attribute("kkname", (concept == self.code("KKNAME")) & at_emergency, text),
            Attribute("iknr", (concept == self.code("IKNR")) & at_emergency, text),
            Attribute("plz", (concept == self.code("ZIPCODE")) & at_emergency, text),
        ]

    def presentation(self) -> list[Attribute]:
        concept, modifier, provider = fact_columns()
        anchor = modifier == ANCHOR
        referral = self.code("REFERRAL")
        transport = self.code("TRANSPORT")
        assessment = self.code("ASSESSMENT")
        triage_sel = (
            concept.startswith("MTS") | concept.startswith("ESI") | concept.startswith(assessment)
        ) & anchor
        cedis_sel = (concept.startswith("CEDIS") | concept.startswith("75322-8")) & anchor
        return [
            Attribute(
                "zuweisung",
                concept.startswith(referral) & anchor,
                decode(code_suffix(concept, len(referral) + 2), REFERRAL_LABELS),
            ),
            Attribute(
                "transport",
                concept.startswith(transport) & anchor,
                decode(concept, _prefixed(transport, TRANSPORT_LABELS)),
            ),
            Attribute(
                "cedis",
                cedis_sel,
                first_match(
                    [
                        (concept.isin("75322-8:UNK", "CEDIS30:UNK"), F.lit("999")),
                        (concept.startswith("75322-8"), code_suffix(concept, 8)),
                        (concept.startswith("CEDIS"), code_suffix(concept, 9)),
                    ]
                ),
            ),
            Attribute("cedis_text", (concept == self.code("COMPLAINT")) & anchor, F.col("tval_char")),
            Attribute(
                "symptom_dauer", (concept == self.code("SYMPTOMDURATION")) & anchor, F.col("nval_num")
            ),
            Attribute(
                "triage",
                triage_sel,
                first_match(
                    [
                        (concept.startswith("MTS:") | concept.startswith("ESI:"), code_suffix(concept, 5)),
                        (concept.startswith(assessment), code_suffix(concept, len(assessment) + 2)),
                    ],
                    concept,
                ),
            ),
            Attribute(
                "triagesystem",
                triage_sel,
                first_match(
                    [
                        (concept.startswith("MTS:"), F.lit("MTS")),
                        (concept.startswith("ESI:"), F.lit("ESI")),
                        (concept == assessment, F.lit("Anderes")),
                    ],
                    concept,
                ),
            ),
        ]

    def vitals(self) -> list[Attribute]:
        concept, modifier, provider = fact_columns()
        anchor = modifier == ANCHOR
        return [Attribute(name, (concept == code) & anchor, F.col("nval_num")) for name, code in VITAL_SIGNS]

    def neurology(self) -> list[Attribute]:
        concept, modifier, provider = fact_columns()
        anchor = modifier == ANCHOR
        attrs = [Attribute(name, (concept == code) & anchor, F.col("nval_num")) for name, code in GCS_ITEMS]
        for kind, family, labels in (
            ("pupillenweite", "SPPL", PUPIL_SIZE_LABELS),
            ("pupillenreaktion", "RPPL", PUPIL_REACTION_LABELS),
        ):
            prefix = self.code(family) + ":"
            for side, site in (("rechts", "R"), ("links", "L")):
                attrs.append(
                    Attribute(
                        f"{kind}_{side}",
                        concept.startswith(prefix) & (modifier == self.code(f"TSITE:{site}")),
                        decode(code_suffix(concept, len(prefix) + 1), labels),
                    )
                )
        attrs.append(
            Attribute(
                "rankin",
                ((concept == "LOINC:75859-9") | concept.startswith("RANKIN:")) & anchor,
                round_score(F.col("nval_num")),
            )
        )
        return attrs

    def infection_control(self) -> list[Attribute]:
        concept, modifier, provider = fact_columns()
        anchor = modifier == ANCHOR
        isolation = self.code("ISOLATION:")
        reason = self.code("ISOREASON:")
        attrs = [
            Attribute(
                "isolation_status",
                concept.startswith(isolation) & anchor,
                decode(concept, _prefixed(isolation, ISOLATION_LABELS)),
            ),
            Attribute(
                "isolation_grund",
                concept.startswith(reason) & anchor,
                decode(concept, _prefixed(reason, ISOLATION_REASON_LABELS)),
            ),
        ]
        for name, pathogen, labels in PATHOGEN_COLUMNS:
            stem = self.code(f"PATHOGENE:{pathogen}")
            attrs.append(
                Attribute(name, concept.startswith(stem) & anchor, decode(concept, _prefixed(stem, labels)))
            )
        return attrs

    def diagnostics(self) -> list[Attribute]:
        concept, modifier, provider = fact_columns()
        anchor = modifier == ANCHOR
        attrs = []
        for name, code, stem in DIAGNOSTIC_TESTS:
            full = f"LOINC:{code}"
            sel = concept.startswith(full) & anchor
            attrs.append(
                Attribute(
                    name,
                    sel,
                    decode(concept, {full: f"{stem} durchgefuehrt", f"{full}:NEG": f"{stem} nicht durchgefuehrt"}),
                )
            )
            attrs.append(Attribute(f"{name}_ts", sel, F.col("start_date")))
        return attrs

    def course(self) -> list[Attribute]:
        concept, modifier, provider = fact_columns()
        transfer = self.code("TRANSFER:")
        discharge = self.code("DISCHARGE:")
        disposition = (
            (concept.contains("TRANSFER") & (concept != self.code("TRANSFER:ZeitpunktVerlegung")))
            | concept.contains("DISCHARGE")
        ) & (modifier == ANCHOR)
        labels = {**_prefixed(transfer, TRANSFER_LABELS), **_prefixed(discharge, DISCHARGE_LABELS)}
        start = F.col("start_date")
        return [
            Attribute("verbleib", disposition, decode(concept, labels)),
            Attribute(
                "triage_ts",
                (concept.startswith("MTS") | concept.startswith("ESI") | (concept == self.code("ASSESSMENT")))
                & (modifier == "effectiveTimeLow"),
                start,
            ),
            Attribute(
                "start_arztkontakt_ts",
                concept.isin(self.code("PHYSENCOUNTER"), self.code("ZeitpunktErsterArztkontakt"))
                & (modifier == "timeLow"),
                start,
            ),
            Attribute(
                "start_therapie_ts",
                concept.isin(self.code("STARTTHERAPY"), self.code("ZeitpunktTherapiebeginn"))
                & (modifier == "effectiveTimeLow"),
                start,
            ),
        ]

    def block(self, name: str) -> list[Attribute]:
        concept, modifier, provider = fact_columns()
        if name not in ENCOUNTER_BLOCKS:
            raise ValueError(f"unknown encounter block {name!r}; choose from {ENCOUNTER_BLOCKS}")
        return getattr(self, name)()

    # -- billed cases ----------------------------------------------------------------------------

    def billing_case(self) -> list[Attribute]:
        key = (self, "billing_case", id(SparkContext._active_spark_context))
        if key not in _ATTRIBUTE_CACHE:
            _ATTRIBUTE_CACHE[key] = self._billing_case()
        return _ATTRIBUTE_CACHE[key]

    def _billing_case(self) -> list[Attribute]:
        concept, modifier, provider = fact_columns()
        billed = provider == BILLING
        start = F.col("start_date")
        number = F.col("nval_num")
        admission = concept.startswith("P21:ADMR") & billed
        discharge = concept.startswith("P21:DISR") & billed
        pre = concept.startswith("P21:PREADM") & billed
        post = concept.startswith("P21:POSTDIS") & billed
        merge = concept.startswith("P21:MERGE") & billed
        merge_joined = concept.startswith("P21:MERGE:J") & billed
        return [
            Attribute("iknr", (concept == self.code("IKNR")) & billed, F.col("tval_char")),
            Attribute("geburtsjahr", (concept == "LOINC:80904-6") & billed & (modifier == ANCHOR), number),
            Attribute("geschlecht", concept.startswith("P21:SEX") & billed, code_suffix(concept, 9)),
            Attribute("zipcode", (concept == self.code("ZIPCODE")) & billed, F.col("tval_char")),
            Attribute("aufnahmedatum", admission, start),
            Attribute("aufnahmegrund", admission, code_suffix(concept, 10)),
            Attribute("aufnahmeanlass", concept.startswith("P21:ADMC") & billed, code_suffix(concept, 10)),
            Attribute("fallzusammenführung_grund", merge & ~concept.startswith("P21:MERGE:J"), code_suffix(concept, 11)),
            Attribute(
                "fallzusammenführung",
                merge_joined,
                F.when(code_suffix(concept, 11) == "J", F.lit("Y")).otherwise(F.lit("NA")),
            ),
            Attribute("verweildauer_intensiv", concept.startswith("P21:DCC") & billed, number),
            Attribute("entlassung_ts", discharge, start),
            Attribute("entlassungsgrund", discharge, code_suffix(concept, 10)),
            Attribute("beatmungsstunden", concept.startswith("P21:DV") & billed, number),
            Attribute("behandlungsbeginn_vorstationär_ts", pre, start),
            Attribute("behandlungstage_vorstationär", pre, number),
            Attribute("behandlungsende_nachstationär_ts", post, start),
            Attribute("behandlungstage_nachstationär", post, number),
        ]

    # -- selectors used by the cohort ---------------------------------------------------------------

    def billing_id(self) -> Column:
        """Facts whose text value is the billing case id."""
        concept, modifier, provider = fact_columns()
        return concept.startswith(self.code("Fall"))


# Built attribute lists per (catalog, blocks, Spark context). Building the column expressions is
# thousands of calls into the JVM, which cost seconds on the driver for every job; the
# expressions are immutable, so jobs of one application share them.
_ATTRIBUTE_CACHE: dict[tuple, list[Attribute]] = {}


def encounter_attributes(catalog: Catalog, blocks: tuple[str, ...] | list[str] | None = None) -> list[Attribute]:
    """Attributes of the chosen encounter blocks (all when ``blocks`` is None), in table order."""
    chosen = ENCOUNTER_BLOCKS if blocks is None else tuple(b for b in ENCOUNTER_BLOCKS if b in set(blocks))
    unknown = set(blocks or ()) - set(ENCOUNTER_BLOCKS)
    if unknown:
        raise ValueError(f"unknown encounter blocks {sorted(unknown)}; choose from {ENCOUNTER_BLOCKS}")
    key = (catalog, chosen, id(SparkContext._active_spark_context))
    if key not in _ATTRIBUTE_CACHE:
        _ATTRIBUTE_CACHE[key] = [a for b in chosen for a in catalog.block(b)]
    return _ATTRIBUTE_CACHE[key]
