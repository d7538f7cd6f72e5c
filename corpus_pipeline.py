"""From raw documents to shards for training, in five stages.

Each stage takes the documents that the one before it kept and returns those
that go on, with all their columns.  Stages carry a document as one value
beside the few columns they work on, so columns of any name pass unharmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bloom import without
from tidewater.llm.decontamination import contaminated, text_key
from tidewater.llm.mixture import mix
from tidewater.llm.sharding import shard_records
from tidewater.llm.similarity_join import near_duplicates
from tidewater.llm.toxicity import THRESHOLD, fit_chain, label_columns
from tidewater.session import fresh_folder
from tidewater.sources.tables import read_table, write_and_read

SHARDS = 8


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(F.struct("*").alias("doc"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject; null and empty texts stay."""
    labels = label_columns(read_table(spark, sf_dir, "labels"))
    chain = fit_chain(docs.select("doc_id", "text"), labels, ["junk", "toxic"])
    return chain.score(_packed(docs, "text")).where((F.col("p_toxic") < THRESHOLD) | (F.coalesce("text", F.lit("")) == "")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Documents without an id come last in a group, and of rows that agree in id
    and text one stays.  Documents without words resemble nothing and all stay.
    """
    # Rows are told apart by what they hold: their place in the files may change before the last scan.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    found = near_duplicates(docs.select(place.alias("place"), "text"), key="place")
    found = write_and_read(spark, found.where("n_shingles > 0").groupBy("place").agg(
        F.first("component").alias("component"), F.count("*").alias("rows")).where("rows > 1 OR place <> component"), "near-duplicate-rows")
    kept = without(_packed(docs, place.alias("place")), "place", found.where("place <> component").select("place"))
    repeated = found.where("place = component").select("place")
    if not repeated.isEmpty():
        kept = without(kept, "place", repeated).unionByName(kept.join(repeated, "place", "left_semi").dropDuplicates(["place"]))
    return kept.select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    found = contaminated(docs.select("text"), read_table(spark, sf_dir, "benchmark").select("item_id", "text"))
    dropped = write_and_read(spark, found.select("text_key").distinct(), "contaminated-texts")
    return without(_packed(docs, text_key(F.col("text")).alias("text_key")), "text_key", dropped).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, repeats as rows of their own."""
    taken = mix(_packed(docs, "doc_id", "source", "text")).where("_copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("doc.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard that holds them and their place in it."""
    placed = shard_records(_packed(docs, "doc_id", "text"), SHARDS, fresh_folder(spark, "slot-map"))
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*kept, F.col("_shard").alias("shard"), F.col("_slot").alias("slot"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
