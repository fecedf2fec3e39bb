"""Generate word n-grams from a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size, when, xxhash64


def explode_word_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into n-grams of length ``width``, as ``window``, ``start`` and ``hash``."""
    last_start = size("words") - col("width")
    starts = when(last_start >= 0, sequence(lit(0), last_start))
    ngram = F.slice("words", col("start") + 1, col("width"))
    ngrams_df = df.withColumn("start", explode(starts)).withColumn("window", ngram)
    return ngrams_df.withColumn("hash", xxhash64("window")).drop("words")
