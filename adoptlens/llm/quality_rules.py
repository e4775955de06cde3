"""Document quality rules, with lines that a host repeats across its documents.

A line is boilerplate of its host if it stands in more of the host's documents than a limit.
Copies of one text count as one document: they repeat its lines too, but which copy stays is for
duplicate removal to decide.  Boilerplate lines are removed; documents that consist mostly of
them are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from adoptlens.llm.lineage import cut
from adoptlens.llm.words import GAP_PATTERN, WORD_PATTERN
from adoptlens.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
#: A host's boilerplate stands in at least so many of its different texts, and in this share of them.
MIN_DOCUMENTS, MAX_SHARE = 20, 0.05
#: Share of its words that a document may lose with boilerplate lines.
MAX_LOSS = 0.5
#: Boilerplate lines that every task may hold at once.
BROADCAST_LINES = 1_000_000


def _repeated_words(words: str) -> Column:
    """Words covered by windows of three words that occur twice or more in the text.

    Window hashes give up their lowest bits for the window's place; after sorting, equal
    windows are neighbours."""
    return F.expr(f"""
        aggregate(
          sort_array(transform(
            filter(places, (x, i) -> (i > 0 and (x ^ places[i - 1]) & ~low = 0)
                                  or (i < size(places) - 1 and (x ^ places[i + 1]) & ~low = 0)),
            x -> x & low)),
          named_struct('n', 0L, 'last', -3L),
          (seen, at) -> named_struct('n', seen.n + least(3L, at - seen.last), 'last', at),
          seen -> seen.n)""")


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ in case, gaps or numbers only; lines without letters, such as
    rows of figures, have to be the same."""
    words = F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D0-9]+", " "))
    return F.xxhash64(F.when(line.rlike(r"\p{L}"), words).otherwise(line))


def _measured(docs: DataFrame) -> DataFrame:
    """`row`, `host` and the measures of each text."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("row", "host", text.alias("text"),
                        F.array_remove(F.split(text, GAP_PATTERN), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_PATTERN)).alias("lines"))
    low = F.expr("shiftleft(1L, cast(ceil(log2(size(words) + 1)) as int)) - 1")
    placed = split.withColumn("low", low).withColumn("places", F.expr("""
        if(size(words) < 3, array(), sort_array(transform(sequence(0, size(words) - 3),
           i -> (xxhash64(words[i], words[i + 1], words[i + 2]) & ~low) | i)))"""))
    return placed.select(
        "row", "host", "text", "lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("words").alias("n_repeat_words"))


def boilerplate_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """Hashes of each host's boilerplate lines, as (`host`, `common`).

    There are at most (lines of a document / `max_share`) of them for a host, on average."""
    copy = F.xxhash64("text").alias("copy")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD_PATTERN))
    texts = (docs.select("host", copy, F.array_distinct(F.transform(lines, _line_hash)).alias("lines"))
             .groupBy("host", "copy").agg(F.first("lines").alias("lines")))
    spread = (texts.select("host", F.explode("lines").alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents))
    sizes = docs.select("host", copy).distinct().groupBy("host").agg(F.count("*").alias("documents"))
    return (spread.join(sizes, "host").where(F.col("n") > max_share * F.col("documents"))
            .groupBy("host").agg(F.collect_list("line").alias("common")))


def quality_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Documents with their quality measures, verdict, and text without boilerplate lines.

    Adds the column `quality`: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`,
    `n_repeat_words`, `base_failed` (under 50 words, or over half of them in repeated windows of
    three), `n_left` (words outside boilerplate) and `kept`.  Null texts count as empty and stay
    null, null hosts as one host, and repeated texts of a host as one document of it."""
    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    common = cut(boilerplate_lines(packed))
    held = common.agg(F.coalesce(F.sum(F.size("common") + 1), F.lit(0))).first()[0]
    common = F.broadcast(common) if held <= BROADCAST_LINES else common
    left = F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(
        F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", _line_hash(x))), "\n"))
    found = (_measured(packed).join(common, "host", "left").withColumn("left", left)
             .withColumn("n_left", F.when(F.col("common").isNull(), F.col("n_words"))
                         .otherwise(F.regexp_count("left", F.lit(WORD_PATTERN)).cast("long")))
             .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
             .withColumn("kept", ~F.col("base_failed") & (F.col("n_left") >= (1 - MAX_LOSS) * F.col("n_words"))))
    measures = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_left", "kept")
    text = F.when(F.col("row.text").isNotNull(), F.col("left"))
    # A caller's filter on the verdict mustn't move below this step: it would work out the
    # measures anew for every word.  Spark moves no filter through a generator.
    done = found.select("row", text.alias("text"), F.explode(F.array(measures)).alias("quality"))
    return done.select(F.col("row").withField("text", F.col("text")).withField("quality", F.col("quality")).alias("row")).select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id", *[f"quality.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "n_left")])
