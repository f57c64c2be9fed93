"""Raw deliveries as CSV files and a multi-line JSON document clean to the same silver rows as Parquet."""

from __future__ import annotations

import json

import pytest

from carelake.plans.layers import Layers
from carelake.specs import RAW_SOURCES


@pytest.fixture(scope="module")
def text_delivery(spark, sf0001, tmp_path_factory):
    """The sf0.001 extracts rewritten as CSV (claims as one JSON array spanning many lines)."""
    out = tmp_path_factory.mktemp("delivery")
    parquet = Layers(spark, sf0001).raw
    for source in RAW_SOURCES:
        df = parquet[source]
        if source == "claims":
            rows = []
            for r in df.orderBy("claim_id", "received_at").collect():
                d = r.asDict()
                d["received_at"] = d["received_at"].strftime("%Y-%m-%dT%H:%M:%SZ")
                rows.append(d)
            (out / "claims.json").write_text(json.dumps(rows, indent=2, ensure_ascii=False))
            continue
        if source == "subscriber":
            # The delivered subscriber file spells two headers with spaces.
            df = df.withColumnRenamed("sub_id", "sub _id").withColumnRenamed("Zip_Code", "Zip Code")
        (
            df.coalesce(1)
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(str(out / f"{source}.csv"))
        )
    return str(out)


@pytest.mark.parametrize("source", RAW_SOURCES)
def test_text_delivery_cleans_like_parquet(spark, sf0001, text_delivery, source):
    formats = {s: "csv" for s in RAW_SOURCES}
    formats["claims"] = "json"
    from_text = Layers(spark, text_delivery, raw_formats=formats).silver(source)
    from_parquet = Layers(spark, sf0001).silver(source)
    assert from_text.columns == from_parquet.columns
    # CSV cannot tell an empty string from NULL, and NULL is filled with 'NA'.
    def norm(rows):
        return sorted(tuple("NA" if v == "" else v for v in r) for r in rows)

    assert norm(from_text.collect()) == norm(from_parquet.collect())
