"""Rule-based document quality with limits set per host.

Every text is measured by a few counts.  Documents that are too short or
mostly repeat themselves fail outright.  The other rules have limits that
depend on the host: each host's rate of rule failures is estimated from all
its documents, drawn towards the corpus rate by a beta prior fitted to the
spread between hosts, so a host with three documents is judged like the
average one.  Hosts that fail often get tighter limits, hosts that rarely
fail get wider ones.  A text that breaks no rule is kept wherever it is from.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table, store

MIN_WORDS = 50
MAX_REPEATED = 0.5
SYMBOLS_PER_WORD = 0.1
REPEATED_LINES = 0.5
CHARS_PER_WORD = 25.0
SPACE = b" \t\n\r\x0b\f"
SYMBOLS = b"#*$%&|<>"
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
#: A host is poor above this many times the corpus failure rate, and trusted below the other.
POOR, TRUSTED = 2.0, 0.5
POOR_SCALE, TRUSTED_SCALE = 0.7, 1.5


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in STATS, over the whole text; all 0 for null.

    Words are split at ASCII white space.  A repeated line has a word and
    equals an earlier line; repeated words lie in a run of three words that
    occurs more than once in the text.
    """
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text or "") - (len(data) - len(data.translate(None, SPACE))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def repeated_words(words: list[bytes]) -> int:
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    first: dict[tuple, int] = {}
    marked = bytearray(len(words))
    for i, run in enumerate(runs):
        j = first.setdefault(run, i)
        if j != i:
            marked[i : i + 3] = marked[j : j + 3] = b"\1\1\1"
    return sum(marked)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with the struct column `__stats`; the text is read once and stays in the JVM otherwise."""

    def run(texts: pa.Array) -> pa.Array:
        columns = zip(*(measure(t.as_py()) for t in texts)) if len(texts) else [[]] * len(STATS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], STATS)

    # Not deterministic, so that the planner computes it once and does not repeat it in a filter.
    stats = F.arrow_udf(run, ", ".join(f"{c} bigint" for c in STATS)).asNondeterministic()
    return docs.withColumn("__stats", stats(F.col(text_col)))


def base_failed() -> Column:
    s = F.col("__stats")
    return (s.n_words < MIN_WORDS) | (s.n_repeat_words > MAX_REPEATED * s.n_words)


def breaks_rule(scale: Column | float = 1.0) -> Column:
    """Whether a text with words is beyond a limit; `scale` widens or tightens all limits."""
    s, scale = F.col("__stats"), F.lit(scale) if isinstance(scale, float) else scale
    return (
        (s.n_symbols > SYMBOLS_PER_WORD * scale * s.n_words)
        | (s.n_dup_lines > F.least(REPEATED_LINES * scale, F.lit(0.9)) * s.n_lines)
        | (s.word_chars > CHARS_PER_WORD * scale * s.n_words)
    )


def host_limits(stats: DataFrame, host_col: str = "source") -> DataFrame:
    """(host, documents, failure_rate, scale) per host from the measured documents.

    The prior's mean is the corpus failure rate and its weight follows from
    how much more the hosts' rates differ than chance alone would make them.
    """
    failed = (base_failed() | breaks_rule()).cast("int")
    hosts = store(stats.groupBy(F.col(host_col).alias("host")).agg(F.count("*").alias("documents"), F.sum(failed).alias("failures")), "hosts")
    mean = hosts.agg(F.sum("failures") / F.sum("documents")).first()[0] or 0.0
    rate = F.col("failures") / F.col("documents")
    chance = F.lit(mean * (1 - mean)) / F.col("documents")
    spread = hosts.agg(F.avg((rate - mean) ** 2 - chance)).first()[0] or 0.0
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e4) if spread > 0 else 1e4
    shrunk = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    scale = F.when(shrunk > POOR * mean, POOR_SCALE).when(shrunk < TRUSTED * mean, TRUSTED_SCALE).otherwise(1.0)
    return store(hosts.select("host", "documents", shrunk.alias("failure_rate"), scale.alias("scale")), "hosts")


def judged(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """`docs` with `__stats`, `__base_failed` and `__kept`.

    Rows without a host form one host of their own.  Null and empty texts have
    no words and fail.  Repeated rows are judged alike.
    """
    rows = measured(docs, text_col)
    hosts = host_limits(rows.select(host_col, "__stats"), host_col).select(F.col("host").alias("__host"), F.col("scale").alias("__scale"))
    joined = rows.join(hosts, F.col(host_col).eqNullSafe(F.col("__host")), "left")
    kept = ~base_failed() & ~breaks_rule(F.coalesce("__scale", F.lit(1.0)))
    return joined.withColumn("__base_failed", base_failed()).withColumn("__kept", kept).drop("__host", "__scale")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    rows = judged(read_table(spark, base_dir, "documents"))
    return rows.select("doc_id", *(F.col("__stats")[c].alias(c) for c in STATS[:5]), F.col("__base_failed").alias("base_failed"), F.col("__kept").alias("kept"))


def drop_poor_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    return judged(docs).where("__kept").select(*docs.columns)
