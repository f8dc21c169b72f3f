"""Rule-based quality checks of documents, computed inside the JVM.

Two fixed rules reject very short texts and texts made of repeated passages.
The rest are compared with the language they claim: a document's histograms
of character classes and of common words are measured against the mean of all
documents of its language by Jensen-Shannon distance.  A document too short
to fill a histogram is not judged by it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"\x20\x09-\x0D"
WINDOW = 8

# The most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was with on be at by",
    "de": "der die und in den von zu das mit sich des auf für ist dem nicht",
    "fr": "de la le et les des en un du une que est pour dans par sur",
    "es": "de la que el en y los se del las un por con no una para",
}

# Characters that are counted by class.  Three further classes hold all other
# symbols, blanks, and the letters and marks of PLAIN.
CHARACTER_CLASSES = {
    "capital": r"\p{Lu}",
    "digit": r"\p{Nd}",
    "sentence": ".,;:!?",
}
PLAIN = r"a-z\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}"
SYMBOLS = "#*$%&|<>"


# Clean prose stays below 0.25 and 0.28; texts of symbols or of bare tables lie above 0.31.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.3, 0.3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{BLANK}]+"), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside a window of eight that occurs twice or more in the text.

    Where some window hashes are equal, they are sorted, so that equal ones
    become neighbours; the positions they cover are then added up without
    counting overlaps twice.
    """
    none = F.lit(0).cast("long")

    def in_windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeats(h)).otherwise(none))

    def repeats(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return _let(placed, lambda s: _let(F.sort_array(again(s)), covered))

    def again(s: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.get(s, i)["hash"].eqNullSafe(x["hash"])

        return F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])

    def covered(at: Column) -> Column:
        fresh = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(fresh, none, lambda total, n: total + n)

    return _let(words, lambda w: F.when(F.size(w) > WINDOW, in_windows(w)).otherwise(none))


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(f"[^{BLANK}]")))
    return _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def class_histogram(text: Column, word_chars: Column, classed: Column) -> Column:
    """Characters of each class, then other symbols, blanks, and plain letters.

    ``classed`` is the text without blanks and plain letters.
    """
    counts = F.array(*(F.regexp_count(classed, F.lit(f"[{k}]")) for k in CHARACTER_CLASSES.values()))
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)
    others = lambda x: F.array(F.length(classed) - total(x), F.length(text) - word_chars, word_chars - F.length(classed))
    return _let(counts, lambda x: F.concat(x, others(x)))


def _word_list(lang: Column) -> Column:
    """The common words of a language as an array; null for other languages."""
    lists = [F.when(lang == name, F.array(*map(F.lit, words.split()))) for name, words in COMMON_WORDS.items()]
    return F.coalesce(*lists)


def common_word_histogram(words: Column, lang: Column) -> Column:
    """How often each common word of the document's language occurs, then all other words.

    Null for languages without a word list.
    """
    listed = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    found = F.filter(words, lambda w: w.isin(listed))
    counts = _let(found, lambda f: F.transform(_word_list(lang), lambda c: F.size(F.filter(f, lambda w: w == c))))
    return _let(counts, lambda x: F.concat(x, F.array(F.size(words) - F.aggregate(x, F.lit(0), lambda a, b: a + b))))


def _total(histogram: Column) -> Column:
    return F.aggregate(histogram, F.lit(0.0), lambda a, b: a + b)


def divergence(histogram: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms; null if either is empty or null."""

    def of_shares(pair: Column) -> Column:
        p, q = pair["p"], pair["q"]
        middle = (p + q) / 2
        term = lambda x: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
        return (term(p) + term(q)) / 2

    shares = lambda h: F.transform(h, lambda x: x / _total(h))
    pairs = F.arrays_zip(shares(histogram).alias("p"), shares(reference).alias("q"))
    distance = F.sqrt(F.greatest(_total(F.transform(pairs, of_shares)), F.lit(0.0)))
    return F.when((_total(histogram) > 0) & (_total(reference) > 0), distance)


def _references(measured: DataFrame, failed: Column) -> DataFrame:
    """Mean histogram of all documents, by language with a word list and for all others together.

    Each document counts as its shares, so a long one weighs no more than a
    short one; those that a fixed rule rejects do not count.
    """
    n_classes, n_words = len(CHARACTER_CLASSES) + 3, len(next(iter(COMMON_WORDS.values())).split()) + 1

    def mean(histogram: str, n: int) -> Column:
        total = _total(F.col(histogram))
        share = lambda i: F.when(~failed & (total > 0), F.col(histogram)[i] / total)
        return F.array(*(F.coalesce(F.avg(share(i)), F.lit(0.0)) for i in range(n)))

    return measured.groupBy("known").agg(mean("classes", n_classes).alias("all_classes"), mean("common", n_words).alias("all_common"))


def judge_quality(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    min_characters: int = 400,
    min_compared_words: int = 80,
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """One row per document: its id, measures and verdicts.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, class_distance, word_distance.  A null
    text counts as empty and fails for having too few words.  Documents of a
    null or unlisted language are compared with the character classes of all
    such documents and have no word distance.  The references are means over
    all documents that pass the two fixed rules, whatever their length and order.  Repeated rows
    stay repeated, and other columns of ``docs`` are not looked at.
    """
    body, language = F.coalesce(F.col(text), F.lit("")), F.col(lang)

    def measures(words: Column) -> Column:
        return _let(F.length(F.array_join(words, "")), lambda n: with_length(words, n))

    def with_length(words: Column, word_chars: Column) -> Column:
        # One pass keeps the classed characters, which are few; the counts run over those.
        classed = F.regexp_replace(body, f"[{BLANK}{PLAIN}]+", "")
        return _let(classed, lambda c: with_classed(words, word_chars, c))

    def with_classed(words: Column, word_chars: Column, classed: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            word_chars.cast("long").alias("word_chars"),
            repeated_lines(body).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.regexp_count(classed, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            class_histogram(body, word_chars, classed).alias("classes"),
            common_word_histogram(words, language).alias("common"),
        )

    # The texts are read once; their measures are small.
    known = F.coalesce(F.when(language.isin(*COMMON_WORDS), language), F.lit(""))
    measured = (
        docs.select(F.col(doc_id).alias("doc_id"), known.alias("known"), _let(words_of(body), measures).alias("m"))
        .select("doc_id", "known", "m.*")
        .checkpoint()
    )

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    strange = (F.col("class_distance") > max_class_distance) | (F.col("word_distance") > max_word_distance)
    by_class = F.when(_total(F.col("classes")) >= min_characters, divergence(F.col("classes"), F.col("all_classes")))
    by_word = F.when(_total(F.col("common")) >= min_compared_words, divergence(F.col("common"), F.col("all_common")))
    # One row for each language with a word list, and one more.
    compared = measured.join(F.broadcast(_references(measured, failed)), "known").select(
        "*", by_class.alias("class_distance"), by_word.alias("word_distance")
    )
    return compared.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.coalesce(strange, F.lit(False))).alias("kept"),
        "class_distance",
        "word_distance",
    )
