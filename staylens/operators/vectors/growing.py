"""A persistent vector index with incremental upserts, whose cost depends only on the new and updated vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.vectors import vector_status
from staylens.operators.vectors.cells import TARGET_RECALL
from staylens.operators.vectors.hashing import HashTables
from staylens.operators.vectors.neighbours import probe_queries
from staylens.plans.ordering import explode_ranked, latest_per_key
from staylens.plans.scratch import materialize
from staylens.sources.schemas import TABLE_SCHEMAS
from staylens.sources.upserts import UpsertTable, build_pushdown_filter

ENTRY_SCHEMA = (
    "hotel_id bigint, row_idx bigint, vector array<float>, codes array<bigint>"
)


class IncrementalIndex:
    """An LSH index stored under `location`, with one entry per `key`.

    Keying by hotel_id keeps each hotel's latest vector; keying by row_idx keeps every vector.
    """

    def __init__(self, spark: SparkSession, location: str, key: str = "hotel_id"):
        self.spark = spark
        self.location = location
        self.key = key
        self.entries = UpsertTable(spark, f"{location}/entries", ENTRY_SCHEMA, [key])
        quarantine_schema = f"{TABLE_SCHEMAS['hotel_vectors']}, reason string"
        self.set_aside = UpsertTable(
            spark, f"{location}/set_aside", quarantine_schema, ["row_idx"]
        )

    def _newer(self, valid_df: DataFrame) -> DataFrame:
        """Return the latest row per key, if the key is new or the row is newer than the indexed one."""
        existing_df = self.entries.read().filter(
            build_pushdown_filter(valid_df, self.key)
        )
        existing_df = existing_df.select(self.key, F.col("row_idx").alias("held"))
        latest_df = latest_per_key(valid_df, [self.key], ["row_idx"]).join(
            existing_df, self.key, "left"
        )
        return latest_df.filter("held IS NULL OR row_idx > held")

    def add(self, vectors: DataFrame) -> None:
        """Upsert rows of a hotel vector table, in any order. Adding the same rows again writes nothing.

        Rows with a null key or an invalid vector are quarantined with a reason and never overwrite an entry.
        """
        if (hash_tables := HashTables.load(self.spark, self.location)) is None:
            hash_tables = HashTables.random()
            hash_tables.save(self.spark, self.location)
        reason = F.when(F.col(self.key).isNull(), f"no_{self.key}").otherwise(
            vector_status(F.col("embedding"))
        )
        validated_df = vectors.withColumn("reason", reason)
        invalid_df = validated_df.filter("reason != 'valid'").distinct()
        invalid_df = invalid_df.join(self.set_aside.read(), "row_idx", "left_anti")
        entries_df = self._newer(validated_df.filter("reason = 'valid'")).select(
            "hotel_id",
            "row_idx",
            F.col("embedding").alias("vector"),
            hash_tables.codes("embedding"),
        )
        for table, updates_df in (
            (self.set_aside, invalid_df),
            (self.entries, entries_df),
        ):
            updates_df = materialize(updates_df)
            if not updates_df.isEmpty():
                table.upsert(updates_df)

    def neighbours(self, probes: DataFrame, recall: float = TARGET_RECALL) -> DataFrame:
        """Return (probe_id, place, hotel_id, row_idx, cosine) for each valid probe. Does not modify the index."""
        hash_tables = HashTables.load(self.spark, self.location) or HashTables.random()
        items = self.entries.read().withColumnRenamed("row_idx", "item_id")
        hits = explode_ranked(
            hash_tables.search(probe_queries(probes), items, recall), "hits"
        )
        return hits.join(items.select("item_id", "hotel_id"), "item_id").select(
            F.col("query_id").alias("probe_id"),
            "place",
            "hotel_id",
            F.col("item_id").alias("row_idx"),
            F.col("score").alias("cosine"),
        )
