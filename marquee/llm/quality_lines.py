"""Quality rules that clean line by line and then judge the document by what is left.

Every line is checked on its own for missing punctuation, navigation and boilerplate. Lines that
fail are removed, and a document that loses too much of its text this way is rejected. Statistics of
repetition reject a document outright. Everything is a column expression: no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]"

# Regular expressions for phrases of notices; a short line that holds one as whole words is boilerplate.
BOILERPLATE = (
    r"all rights reserved",
    r"(?:accept|accepting|allow|enable|uses?|using|use of) (?:all )?cookies",
    r"cookie (?:notice|policy|preferences|settings)",
    r"copyright (?:©|\(c\)|\d{4})",
    r"enable javascript",
    r"licensed under (?:a |the )?(?:apache|cc|creative commons|gnu|mit)",
    r"(?:please|must|need to|have to) log in",
    r"log in (?:here|now|or (?:register|sign up)|to (?:comment|continue|post|reply|view|your account))",
    r"lorem ipsum",
    r"privacy policy",
    r"sign up (?:here|now|today|for (?:free|our|the newsletter)|to (?:our|receive))",
    r"subscribe (?:here|now|today|to (?:our|the newsletter|this))",
    r"terms of service",
    r"terms of use",
)

# Words of buttons and footers that prose has too; they count only in lines as short as headings.
LABELS = ("cookies?", "copyright", "log in", "sign up", "subscribe")

# Punctuation of any script, but for symbols and bullets. Some languages close a quotation with the mark
# that others open it with, and Thai and Lao sentences end without a mark.
END_MARKS = r"\p{Po}\p{Pe}\p{Pf}“‘«‹\p{IsThai}\p{IsLao}&&[^#%&*@/\\}•‣·†‡§¶]"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules.

    ``end_marks`` are the characters a prose line may end with. Lines of fewer than
    ``short_line_words`` words may end without one, as headings do. A line is navigation when more
    than ``max_marked_share`` of its words carry a separator or symbol, and boilerplate when it
    holds one of ``boilerplate`` in at most ``boilerplate_chars`` characters, or one of ``labels`` in
    fewer than ``short_line_words`` words. Both are regular expressions in lower case that match
    whole words. A document is rejected when the removed lines held more than ``max_lost_share`` of its characters.
    """

    end_marks: str = END_MARKS
    short_line_words: int = 4
    max_marked_share: float = 0.3
    boilerplate: Sequence[str] = BOILERPLATE
    boilerplate_chars: int = 300
    labels: Sequence[str] = LABELS
    max_lost_share: float = 0.4


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def _holds(text: Column, phrases: Sequence[str]) -> Column:
    """Whether the text has one of the phrases, not as a part of longer words."""
    letter = r"[\p{L}\p{M}\p{N}_]"
    return text.rlike(f"(?<!{letter})(?:{'|'.join(phrases)})(?!{letter})") if phrases else F.lit(False)


def _line_passes(line: Column, rules: LineRules) -> Column:
    """Whether a line meets all rules; cheap tests come first and spare most lines the others."""
    n_words = F.regexp_count(line, F.lit(f"{WORD}+"))
    marks = F.regexp_count(line, F.lit(r"[#*$%&|<>•»]+|!!+|\?\?+"))
    ends_well = line.rlike(f"[{rules.end_marks}][{SPACE}]*$") | (n_words < rules.short_line_words)
    lower = F.lower(line)
    notice = ((F.length(line) <= rules.boilerplate_chars) & _holds(lower, rules.boilerplate)) | (
        (n_words < rules.short_line_words) & _holds(lower, rules.labels))
    return ends_well & ((marks == 0) | (marks <= rules.max_marked_share * n_words)) & ~notice


def _repeated_windows(hashes: Column) -> Column:
    """Windows as (hash, place), sorted, so that equal ones stand side by side; NULL if all differ."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), placed)


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      rules: LineRules = LineRules(), window: int = 8, min_words: int = 20,
                      max_repeat_percent: int = 30) -> DataFrame:
    """Statistics, the verdict and the cleaned text of every document.

    Returns all columns of ``docs`` except ``text_col`` and any that share a name with the results,
    then ``text_col`` itself and:

    * ``n_words``, ``word_chars`` (characters inside words), ``n_symbols``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words inside ``window``-word windows that occur twice or more;
      ``window`` is a power of two
    * ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated
    * ``clean_text``: the lines that pass, joined as they were
    * ``kept``: false when ``base_failed`` or when too much text was removed

    NULL and empty texts have no words and are rejected. Repeated rows are judged each on its own.
    """
    results = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
               "clean_text", "kept")
    others = [c for c in docs.columns if c not in (id_col, text_col, *results)]
    text = F.coalesce(docs[text_col], F.lit(""))
    # Other columns travel as one, so that none can share a name with a step.
    rows = docs.select(docs[id_col], F.struct(F.lit(0), *[docs[c] for c in others]).alias("other columns"), docs[text_col], _words(text).alias("__words"),
                       F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("__lines"))
    rows = rows.withColumns({
        "__hashes": F.transform("__words", lambda w: F.xxhash64(w)),
        "__passed": F.filter("__lines", lambda line: _line_passes(line, rules)),
    })
    # Hashes of windows, each joined from those of two halves; a step reads the column before it.
    half = 1
    while half < window:
        rest = F.greatest(F.size("__hashes") - half, F.lit(0))
        rows = rows.withColumn("__hashes", F.zip_with(
            F.slice("__hashes", 1, rest), F.slice("__hashes", 1 + half, rest), lambda a, b: F.xxhash64(a, b)))
        half *= 2
    rows = rows.withColumn("__placed", _repeated_windows(F.col("__hashes")))
    # The places of repeated windows in order give the words they cover in one pass.
    placed = F.col("__placed")
    twice = F.filter(placed, lambda w, i: (w.h == F.get(placed, i - 1).h) | (w.h == F.get(placed, i + 1).h))
    rows = rows.withColumn("__starts", F.sort_array(F.transform(twice, lambda w: w.i)))
    covered = F.aggregate(
        "__starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a.n + s + window - F.greatest(s, a.end)).alias("n"),
                              (s + window).alias("end")),
        lambda a: a.n)
    rows = rows.select(
        id_col, "other columns", text_col,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[#*$%&|<>]"))
         .cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        (F.length(F.array_join("__passed", "")) / F.nullif(F.length(F.array_join("__lines", "")), F.lit(0))).alias("share left"),
        F.array_join("__passed", "\n").alias("clean_text"))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    enough = F.coalesce(F.col("share left") >= 1 - rules.max_lost_share, F.lit(False))
    rows = rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough)
    return rows.select(id_col, *[F.col("other columns")[c].alias(c) for c in others], text_col, *results)


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that :func:`measure_documents` keeps, with their cleaned text and all columns.

    Rows are dropped by a generator instead of a filter. The optimizer would move a filter below the
    steps it depends on and so work out the statistics many times over.
    """
    # All columns travel as one, so that none can be mistaken for a statistic of the same name.
    rows = docs.select(id_col, text_col, F.struct(*docs.columns).alias("whole row"))
    measured = measure_documents(rows, id_col, text_col, **options)
    columns = [F.col("clean_text").alias(c) if c == text_col else F.col("whole row")[c].alias(c) for c in docs.columns]
    return measured.select(F.inline(F.when(F.col("kept"), F.array(F.struct(*columns)))))
