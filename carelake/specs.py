"""Table specifications: raw sources, gold star schema and result tables.

One place holds every table's columns, declared types, declared string
lengths, key and storage layout. The cleaning, modelling, audit, load and
layout code all read from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw extracts, in the order the cleaning run processes them.
RAW_SOURCES = (
    "patient_records",
    "subscriber",
    "claims",
    "hospital",
    "disease",
    "policy_group",
    "subgroup",
    "grpsubgrp",
)

# Column headers of the raw extracts as delivered (Parquet delivery; the CSV
# headers 'sub _id' and 'Zip Code' are repaired by the subscriber cleaning).
RAW_COLUMNS = {
    "patient_records": ("Patient_id", "Patient_name", "patient_gender", "patient_birth_date", "patient_phone",
                        "disease_name", "city", "hospital_id"),
    "subscriber": ("sub_id", "first_name", "last_name", "Birth_Date", "Gender", "Phone", "Street", "City",
                   "Country", "Zip_Code", "Subgrp_id", "Elig_ind", "eff_date", "term_date"),
    "claims": ("claim_id", "patient_id", "SUB_ID", "disease_name", "claim_type", "claim_amount",
               "Claim_Or_Rejected", "claim_date", "received_at"),
    "hospital": ("Hospital_id", "Hospital_name", "city", "state", "country"),
    "disease": ("Disease_ID", "Disease_name", "SubGrpID"),
    "policy_group": ("Grp_Id", "Grp_Name", "Grp_Type", "Country", "city", "premium_written", "year"),
    "subgroup": ("SubGrp_id", "SubGrp_Name", "Monthly_Premium"),
    "grpsubgrp": ("SubGrp_ID", "Grp_Id"),
}
# Raw columns that are not text (claims arrive as a typed document).
RAW_NON_TEXT = {("claims", "claim_id"), ("claims", "received_at")}


@dataclass(frozen=True)
class Column:
    name: str
    type: str  # Spark SQL type of the stored value
    length: int | None = None  # declared VARCHAR length, if any

    @property
    def declared(self) -> str:
        """The declared warehouse type, e.g. VARCHAR(200)."""
        return f"VARCHAR({self.length})" if self.length else self.type.upper()


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: str | None = None  # declared primary key (first column)
    dist_key: str | None = None  # co-location key; None means replicated
    sort_key: str | None = None
    replicated: bool = False
    props: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        """Spark column list. Lengths go in comments: longer strings must load unchanged."""
        parts = []
        for c in self.columns:
            spark_type = "STRING" if c.length else c.type.upper()
            comment = f" COMMENT 'declared {c.declared}'" if c.length else ""
            parts.append(f"`{c.name}` {spark_type}{comment}")
        return ", ".join(parts)

    @property
    def schema_string(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)


def _s(name: str, n: int) -> Column:
    return Column(name, "string", n)


# Gold star schema: seven dimensions and the claims fact.
GOLD_TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "dim_hospital",
            (_s("hospital_id", 10), _s("hospital_name", 200), _s("city", 100), _s("state", 100), _s("country", 100)),
            key="hospital_id", dist_key="hospital_id", sort_key="hospital_id",
        ),
        Table(
            "dim_disease",
            (Column("disease_id", "int"), _s("disease_name", 200), _s("subgrp_id", 10)),
            key="disease_id", dist_key="disease_name", sort_key="disease_name",
        ),
        Table(
            "dim_subgroup",
            (_s("subgrp_id", 10), _s("subgrp_name", 200), Column("monthly_premium", "decimal(10,2)"), _s("grp_id", 10)),
            key="subgrp_id", dist_key="subgrp_id", sort_key="subgrp_id",
        ),
        Table(
            "dim_group",
            (
                _s("grp_id", 10), _s("grp_name", 200), _s("grp_type", 20), _s("country", 100), _s("city", 100),
                Column("premium_written", "decimal(14,2)"), Column("year", "int"),
            ),
            key="grp_id", dist_key="grp_id", sort_key="grp_type",
        ),
        Table(
            "dim_subscriber",
            (
                _s("sub_id", 20), _s("first_name", 100), _s("last_name", 100), Column("birth_date", "date"),
                _s("gender", 10), _s("phone", 20), _s("street", 200), _s("city", 100), _s("country", 100),
                _s("zip_code", 20), _s("subgrp_id", 10), _s("elig_ind", 5), Column("eff_date", "date"),
                Column("term_date", "date"),
            ),
            key="sub_id", dist_key="sub_id", sort_key="sub_id",
        ),
        Table(
            "dim_patient",
            (
                _s("patient_id", 20), _s("patient_name", 200), _s("patient_gender", 10),
                Column("patient_birth_date", "date"), _s("patient_phone", 20), _s("disease_name", 200),
                _s("city", 100), _s("hospital_id", 10), _s("hospital_name", 200),
            ),
            key="patient_id", dist_key="patient_id", sort_key="patient_id",
        ),
        Table(
            "dim_date",
            (
                Column("date_id", "int"), Column("full_date", "date"), Column("day", "int"), Column("month", "int"),
                _s("month_name", 20), Column("quarter", "int"), Column("year", "int"),
            ),
            key="date_id", dist_key=None, sort_key="full_date", replicated=True,
        ),
        Table(
            "fact_claims",
            (
                Column("claim_id", "int"), _s("patient_id", 20), _s("sub_id", 20), _s("disease_name", 200),
                _s("hospital_id", 10), _s("subgrp_id", 10), _s("grp_id", 10), Column("date_id", "int"),
                _s("claim_type", 50), Column("claim_amount", "decimal(12,2)"), _s("claim_or_rejected", 5),
                Column("claim_date", "date"),
            ),
            key="claim_id", dist_key="patient_id", sort_key="claim_date",
        ),
    )
}

# Dimensions are built before the fact, which looks them up.
GOLD_BUILD_ORDER = (
    "dim_hospital", "dim_disease", "dim_subgroup", "dim_group",
    "dim_subscriber", "dim_patient", "dim_date", "fact_claims",
)

# Stored answers to the thirteen business questions. All are small and replicated.
RESULT_TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table("max_claims_by_disease", (_s("disease_name", 200), Column("total_claims", "int")), replicated=True),
        Table(
            "subscribers_under_30",
            (_s("sub_id", 20), _s("first_name", 100), _s("last_name", 100), Column("age", "int"), _s("subgrp_id", 10)),
            replicated=True,
        ),
        Table(
            "group_max_subgroups",
            (_s("grp_id", 10), _s("grp_name", 200), Column("subgroup_count", "int")), replicated=True,
        ),
        Table("hospital_most_patients", (_s("hospital_name", 200), Column("patient_count", "int")), replicated=True),
        Table(
            "most_subscribed_subgroup",
            (_s("subgrp_id", 10), _s("subgrp_name", 200), Column("subscription_count", "int")), replicated=True,
        ),
        Table("total_rejected_claims", (Column("total_rejected", "int"),), replicated=True),
        Table("top_claim_city", (_s("city", 100), Column("claim_count", "int")), replicated=True),
        Table("govt_vs_private", (_s("grp_type", 20), Column("subscriber_count", "int")), replicated=True),
        Table("avg_monthly_premium", (Column("average_monthly_premium", "decimal(10,2)"),), replicated=True),
        Table(
            "most_profitable_group",
            (_s("grp_id", 10), _s("grp_name", 200), Column("total_revenue", "decimal(38,2)")), replicated=True,
        ),
        Table(
            "patients_under_18_cancer",
            (_s("patient_id", 20), _s("patient_name", 200), Column("age", "int"), _s("disease_name", 200)),
            replicated=True,
        ),
        Table(
            "cashless_high_charges",
            (_s("patient_id", 20), _s("sub_id", 20), _s("elig_ind", 5), Column("claim_amount", "decimal(12,2)")),
            replicated=True,
        ),
        Table(
            "female_over_40_knee_surgery",
            (
                _s("patient_id", 20), _s("patient_name", 200), _s("patient_gender", 10),
                Column("patient_birth_date", "date"), _s("disease_name", 200), _s("hospital_name", 200),
            ),
            replicated=True,
        ),
    )
}

QUESTION_ORDER = tuple(RESULT_TABLES)
