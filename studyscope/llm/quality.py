"""Quality rules from distribution divergence: does a text look like others of its language?

Two histograms describe a text: the share of each kind of character and the share of each common word. Both
are compared, by Jensen-Shannon distance (0: equal, 1: nothing in common), with the usual histogram of all
documents of the same language: the median share of each kind of character, which junk hardly moves, and the
mean share of each common word. Texts far from it, such as menus, shouted or symbol-laden text, are
rejected. Short texts give ragged histograms, so below a minimum length the comparison accepts. Plain rules
on length and repetition go first.

Everything is built-in column expressions; the only shuffle is of one partial histogram per language and task.

Results for odd input: a null text has no words and fails; a null language counts as a language of its own;
repeated rows are judged alike, each on its own row; an empty table gives an empty result. The verdict is a
struct in one new column, and the input's own columns travel packed, so no name can clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.operators.joins import join_small
from studyscope.session import new_work_folder

#: White space between words: space and the control characters from tab to carriage return.
WORD_BREAK = "[ \t-\r]+"

#: Fifteen of the most common words of English, French, German and Spanish.
COMMON_WORDS = sorted({
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "with", "as",
    "de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "est", "que", "pour", "dans", "qui",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "auf", "für", "ist", "im", "dem", "nicht",
    "el", "y", "los", "se", "del", "las", "por", "con", "no", "para", "al", "lo", "como", "su", "más",
})

#: Kinds of characters in words, beside lower-case and caseless letters.
CHARACTER_KINDS = [r"\p{Lu}", r"\p{N}", r"[.,;:!?'\"()\-]", r"[#*$%&|<>]"]

SYMBOLS = "[^#*$%&|<>]+"
WINDOW = 8

#: Distances beyond which a text is rejected: one that is far in its characters, one that is far in its words,
#: and one that is fairly far in both. Of labelled good texts, fewer than one in a thousand is that far.
MAX_CHARACTER_DISTANCE = 0.27
MAX_WORD_DISTANCE = 0.40
MAX_BOTH_DISTANCES = (0.20, 0.26)

#: Texts with fewer words are too short to compare.
MIN_WORDS = 50


def repeated_word_count(windows: Column, size: int = WINDOW) -> Column:
    """Words covered by windows that occur more than once, from the hashes of all windows in order.

    The hashes are sorted together with their positions, so equal windows become neighbours.
    """
    def covered(s: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(s, i)["hash"] == F.get(s, j)["hash"], F.lit(False))

        repeated = F.filter(s, lambda window, i: same(i, i - 1) | same(i, i + 1))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda window: window["at"])),
            F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
            lambda acc, at: F.struct((at + size).alias("end"), (acc["n"] + at + size - F.greatest(at, acc["end"])).alias("n")),
            lambda acc: acc["n"],
        )

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at")))
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), F.transform(F.array(F.sort_array(placed)), covered)[0]
    ).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame, carried: list[str], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``carried`` columns of each row packed as ``row``, with its language, plain measures and histograms."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.col("words")
    split = docs.select(
        F.struct(*carried).alias("row"),
        F.col(lang_col).cast("string").alias("lang"),
        F.array_remove(F.split(text, WORD_BREAK), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]")).alias("lines"),
    )
    counted = split.select(
        "row", "lang", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.array_join("words", "").alias("joined"),
        F.filter("words", lambda w: w.isin(*COMMON_WORDS)).alias("common"),
        F.when(
            F.size("words") >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - WINDOW),
                lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    marked = counted.select(
        "*", F.length("joined").cast("long").alias("word_chars"),
        F.regexp_replace("joined", r"[\p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
    )
    kinds = [F.length("marks") - F.length(F.regexp_replace("marks", kind, "")) for kind in CHARACTER_KINDS]
    hits = [F.size("common") - F.size(F.array_remove("common", word)) for word in COMMON_WORDS]
    return marked.select(
        "row", "lang", "n_words", "word_chars",
        F.length(F.regexp_replace("marks", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_word_count(F.col("windows")).alias("n_repeat_words"),
        F.array(F.col("word_chars") - F.length("marks"), *kinds).cast("array<double>").alias("characters"),
        F.array(F.col("n_words") - F.size("common"), *hits).cast("array<double>").alias("vocabulary"),
    )


def shares(counts: Column, total: Column) -> Column:
    """Counts as shares of their total; zeros where there is nothing to count."""
    return F.transform(counts, lambda n: F.when(total > 0, n / F.greatest(total, F.lit(1))).otherwise(F.lit(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 to 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, t: s + t) / 2, F.lit(0.0)))


def judge(docs: DataFrame, carried: list[str], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``carried`` columns of each row, packed as ``row``, with a struct ``quality``: measures and verdict.

    The measured rows are written once to the shared folder, so that the texts aren't measured again when
    they meet the language references; carry no more columns than are needed.
    """
    spark = docs.sparkSession
    measured = measure(docs, carried, text_col, lang_col).withColumns({
        "characters": shares(F.col("characters"), F.aggregate("characters", F.lit(0.0), lambda s, n: s + n)),
        "vocabulary": shares(F.col("vocabulary"), F.col("n_words")),
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    })
    folder = new_work_folder(spark, "quality")
    measured.write.parquet(folder)
    measured = spark.read.schema(measured.schema).parquet(folder)

    typical = measured.where((F.col("n_words") >= MIN_WORDS) & ~F.col("base_failed"))
    references = typical.groupBy(F.col("lang").alias("of_lang")).agg(
        F.array(*[F.percentile_approx(F.col("characters")[k], 0.5) for k in range(len(CHARACTER_KINDS) + 1)])
        .alias("usual_characters"),
        F.array(*[F.avg(F.col("vocabulary")[k]) for k in range(len(COMMON_WORDS) + 1)]).alias("usual_vocabulary"),
    )
    same_language = F.col("lang").eqNullSafe(F.col("of_lang"))
    compared = join_small(measured, references, same_language, "left").withColumns({
        "character_distance": jensen_shannon(F.col("characters"), F.col("usual_characters")),
        "word_distance": jensen_shannon(F.col("vocabulary"), F.col("usual_vocabulary")),
    })
    characters, vocabulary = F.col("character_distance"), F.col("word_distance")
    far = (characters > MAX_CHARACTER_DISTANCE) | (vocabulary > MAX_WORD_DISTANCE)
    far |= (characters > MAX_BOTH_DISTANCES[0]) & (vocabulary > MAX_BOTH_DISTANCES[1])
    far &= F.col("n_words") >= MIN_WORDS
    kept = ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                "character_distance", "word_distance"]
    return compared.select("row", F.struct(*measures, kept.alias("kept")).alias("quality"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows that pass, with their own columns."""
    return judge(docs, docs.columns).where("quality.kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, distances and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge(docs, ["doc_id"]).select("row.doc_id", "quality.*")
