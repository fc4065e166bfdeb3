"""From raw documents to packed training sequences, in five stages.

Toxic documents go, near copies shrink to one document each, secrets are
blacked out, sources are mixed to their weights, and what remains is tokenized
and packed.  Every stage is a function of (spark, docs, base folder); its result
is written as Parquet and is the next one's input.  All stages but the last keep
the columns of their input, whatever their names.  Null texts count as empty,
and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.common import read, saved
from chatlens.llm.mixing import mix_sources, repeating_weights
from chatlens.llm.packing import pack_documents
from chatlens.llm.secrets import KINDS, find_secrets, redact
from chatlens.llm.simhash import first_rows
from chatlens.llm.toxicity import fit_toxicity, score_toxicity, training_labels


def carried(docs: DataFrame) -> DataFrame:
    """The columns that stages read, with every row as a whole in ``whole``, out of their way."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("whole"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    model = fit_toxicity(docs, training_labels(read(spark, base_dir, "labels")))
    return score_toxicity(carried(docs), model).where("predicted = 0").select("whole.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Where several rows of a group share that id, one of them stays.  A row
    without an id stays only where its whole group has none.
    """
    # Rows are told apart by all their columns, as ids may be missing or repeated.
    rows, row_key = carried(docs), F.sha2(F.to_json("whole"), 256)
    keep = saved(first_rows(rows, row_key), "kept-rows")
    kept = rows.select("whole", row_key.alias("row_key")).join(keep, "row_key", "left_semi")
    return kept.dropDuplicates(["row_key"]).select("whole.*")


def black_out_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace the secrets in every text; endpoints of credentials are no secret and stay."""
    spans = F.filter("secrets", lambda s: s["kind"] != KINDS.index("endpoint"))
    clean = find_secrets(carried(docs)).select("whole", redact(F.col("text"), spans).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[new.get(c, F.col("whole").getField(c)).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of all words."""
    mixed = mix_sources(carried(docs), repeating_weights(docs))
    return mixed.select(F.explode(F.array_repeat("whole", F.col("copies").cast("int"))).alias("whole")).select("whole.*")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize and pack: one row per piece, with its token ids and its place in a sequence."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", black_out_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
