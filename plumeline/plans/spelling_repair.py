"""Standardize the spelling of plants, types, tags and statuses so that reports don't drop or split rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plumeline.functions.clock import midnight
from plumeline.functions.text import reading_id
from plumeline.operators.rows import collect_distinct_days
from plumeline.operators.skew import broadcast_if_small, lookup
from plumeline.operators.spellings import SpellingCorrector, find_misspellings
from plumeline.plans.maintenance import mark_stale
from plumeline.schemas import TAG_KEYS
from plumeline.session import checkpoint
from plumeline.sources.store import Store


def repair_spellings(store: Store) -> DataFrame:
    """Correct misspellings in the stored readings, waste and tag master, and return the replaced spellings.

    Replacements are recorded and affected days marked stale before any table is repaired. A repair only
    makes the canonical spellings more frequent, so a job interrupted between tables picks the same ones
    on retry. Only partitions that contain a misspelling are rewritten, without a shuffle.
    """
    tables = {
        "readings": store.readings,
        "waste": store.waste,
        "tag_master": store.tag_master,
    }
    misspellings = checkpoint(
        find_misspellings(
            {name: table.read() for name, table in tables.items()}, store.plants.read()
        )
    )
    affected_tables = {
        name for (name,) in misspellings.select("table_name").distinct().collect()
    }
    if not affected_tables:
        return misspellings
    store.replaced_spellings.upsert(
        misspellings, ["table_name", "column_name", "spelling"]
    )

    corrector = SpellingCorrector(misspellings)
    repaired = {
        "readings": corrector.repair(store.readings.read()).withColumn(
            "u_id", reading_id()
        ),
        "waste": corrector.repair(store.waste.read()).withColumn(
            "u_id", reading_id(midnight("month_end"))
        ),
        "tag_master": corrector.repair(store.tag_master.read()),
    }
    repaired_tags = (
        repaired["tag_master"]
        .where("repaired")
        .select(*TAG_KEYS, lit(True).alias("relisted"))
        .distinct()
    )
    joined_df = lookup(
        repaired["readings"], broadcast_if_small(repaired_tags), TAG_KEYS, "left"
    )
    mark_stale(
        store, collect_distinct_days(joined_df.where(col("repaired") | col("relisted")))
    )

    for name in sorted(affected_tables):
        table, df = tables[name], repaired[name]
        affected_partitions = table.partitions_of(df.where("repaired"))
        table.replace(
            table.within(df, affected_partitions), affected_partitions, rebalance=False
        )
    return misspellings
