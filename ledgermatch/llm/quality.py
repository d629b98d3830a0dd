"""Quality rules judged per document and per host.

Each document is measured and checked against rules.  Failures are then summed
by host (``source``), and each host's failure rate is shrunk towards the rate
of all hosts with a beta prior fitted to them, so that a host with three
documents is not condemned by one.  On hosts that stay bad, a document that
breaks a soft rule is dropped too; a clean document is kept wherever it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.batches import per_text
from ledgermatch.session import materialize

RUN_WORDS = 5
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"

MIN_WORDS = 10
#: Most words, in percent, that may lie in runs the text repeats.
MAX_REPEATED = 20
#: Soft rules: symbols per 100 words, and repeated lines per 100 lines.
MAX_SYMBOLS = 10
MAX_REPEATED_LINES = 30
#: Shrunk failure rate from which a host is bad.
BAD_HOST_RATE = 0.5

MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")


def repeated_words(words: list[bytes], run: int = RUN_WORDS) -> int:
    """How many words lie in a run of ``run`` words that occurs at least twice."""
    first: dict[tuple, int] = {}
    hit = bytearray(len(words))
    mark = b"\x01" * run
    for at, gram in enumerate(zip(*(words[i:] for i in range(run)))):
        seen = first.setdefault(gram, at)
        if seen != at:
            hit[seen:seen + run] = mark
            hit[at:at + run] = mark
    return hit.count(1)


def measure(text: str) -> tuple[int, ...]:
    """The values of MEASURES for one text; words are runs of anything but ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - (len(data) - len(data.translate(None, SPACES))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words))


def host_rates(judged: DataFrame) -> DataFrame:
    """(host, n_documents, n_failed, rate): failure rates shrunk with an empirical beta prior.

    The prior's mean and strength are fitted by moments to the raw rates of
    all hosts.  Where hosts do not differ by more than chance, every host gets
    the common rate.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_documents"),
                                       F.sum(F.col("failed").cast("long")).alias("n_failed"))
    raw = F.col("n_failed") / F.col("n_documents")
    total = hosts.agg(
        (F.sum("n_failed") / F.sum("n_documents")).alias("mean"), F.var_pop(raw).alias("spread"),
        F.avg(1 / F.col("n_documents")).alias("per_document"))
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - chance * F.col("per_document"), F.lit(0.0))
    strength = F.when(between > 0, F.greatest(chance / between - 1, F.lit(1.0))).otherwise(F.lit(1e9))
    prior = total.select("mean", strength.alias("strength"))
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).select(
        "host", "n_documents", "n_failed",
        ((F.col("n_failed") + F.col("mean") * F.col("strength"))
         / (F.col("n_documents") + F.col("strength"))).alias("rate"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``documents`` (doc_id, text, source).

    ``base_failed``: fewer than MIN_WORDS words, or too many words in repeated
    runs.  ``soft_failed``: too many symbols or repeated lines.  ``kept``: not
    base_failed, and not soft_failed on a bad host.  Null and empty texts have
    no words and fail.  Rows without a source form one host.  Repeated rows
    are judged alike; other columns are ignored.
    """
    measured = per_text(documents.select("doc_id", F.col("source").alias("host"), "text"), lambda: measure,
                        MEASURES, keep=("doc_id", "host"))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    soft = ((100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines")))
    judged = materialize(measured.withColumn("base_failed", base).withColumn("soft_failed", soft)
                         .withColumn("failed", F.col("base_failed") | F.col("soft_failed")), "quality")
    bad = host_rates(judged).filter(F.col("rate") >= BAD_HOST_RATE).select(F.col("host").alias("bad_host"),
                                                                           F.lit(True).alias("bad"))
    return (judged.join(bad, F.col("host").eqNullSafe(F.col("bad_host")), "left")
            .withColumn("host_failed", F.coalesce("bad", F.lit(False)))
            .withColumn("kept", ~F.col("base_failed") & ~(F.col("host_failed") & F.col("soft_failed")))
            .drop("bad_host", "bad", "failed"))
