"""Search for short benchmark items inside long documents.

A document may hold thousands of times more shingles than an item, so whole-set
similarity says nothing.  Containment does: items are partitioned by size, and
each is indexed by a MinHash sketch, its smallest shingle hashes.  The sketch
has one hash more than the item may lack, so a document that contains enough of
the item always holds one of them.  Documents found that way are read again and
the item's shingles are compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.session import broadcast_if_small, materialize, read_table


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.col(text)), r"[\x20\x09-\x0D]+"), lambda word: word != "")


def _hashes(width: int) -> Column:
    """Hashes of all ``width``-word shingles of the array ``words``."""
    words = F.col("words")
    return F.when(F.size(words) >= width, F.transform(
        F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*(words[i + k] for k in range(width)))))


def _shingles(width: int) -> Column:
    words = F.col("words")
    return F.when(F.size(words) >= width, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(words) - width + 1), lambda i: F.concat_ws(" ", F.slice(words, i, width)))))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80,
                         key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds for the most part.

    Texts are compared by distinct ``width``-word shingles in lower case; an
    item with fewer words has shingles of its own length.  A pair qualifies
    when at least ``percent`` of the item's shingles occur in the document.
    Returns ``key, item, n_shingles, n_found, containment``.

    Null and blank texts match nothing, and neither do rows with a null key or
    item.  Repeated documents or items with one id give one row, with the best
    containment.  Other columns are ignored.
    """
    items = (benchmark.where(F.col(item).isNotNull()).select(F.col(item).alias("item"), _words(text).alias("words"))
             .where("size(words) > 0").withColumn("text_number", F.monotonically_increasing_id())
             .withColumn("width", F.least(F.lit(width), F.size("words"))))
    items = materialize(items, "items")
    docs = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    found = None
    for (size,) in items.select("width").distinct().collect():  # at most ``width`` values
        pairs = _contained(docs, items.where(F.col("width") == size), size, percent)
        found = pairs if found is None else found.union(pairs)
    if found is None:
        found = _contained(docs.limit(0), items, width, percent)
    best = found.groupBy("doc", "item").agg(F.max(F.struct("containment", "n_shingles", "n_found")).alias("best"))
    return best.select(F.col("doc").alias(key), F.col("item").alias(item), "best.n_shingles", "best.n_found",
                       "best.containment")


def _contained(docs: DataFrame, items: DataFrame, width: int, percent: int) -> DataFrame:
    of_items = items.select("item", "text_number", F.explode(_shingles(width)).alias("shingle"))
    sizes = of_items.groupBy("text_number").agg(F.count("*").alias("n_shingles"))
    hashed = (items.select("item", "text_number", F.explode(F.array_distinct(_hashes(width))).alias("hash"))
              .join(sizes, "text_number"))
    smallest = Window.partitionBy("text_number").orderBy("hash")
    # Partitions by size: an item of n shingles may lack the given share of n.
    sketch = materialize(hashed.withColumn("place", F.row_number().over(smallest))
                         .where(F.col("place") <= F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1)
                         .select("hash").distinct(), "sketch")
    words = docs.select("doc", _words("text").alias("words"))
    candidates = materialize(
        words.select("doc", F.explode(_hashes(width)).alias("hash")).join(broadcast_if_small(sketch), "hash")
        .select("doc").distinct(), "candidates")
    again = docs.join(broadcast_if_small(candidates), "doc").select(
        "doc", F.monotonically_increasing_id().alias("copy"), _words("text").alias("words"))
    wanted = materialize(of_items.join(sizes, "text_number"), "shingles")
    return (again.select("doc", "copy", F.explode(_shingles(width)).alias("shingle")).join(broadcast_if_small(wanted), "shingle")
            .groupBy("doc", "copy", "item", "text_number").agg(F.count("*").alias("n_found"), F.first("n_shingles").alias("n_shingles"))
            .where(F.col("n_found") * 100 >= F.col("n_shingles") * percent)
            .select("doc", "item", "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document gives away."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
