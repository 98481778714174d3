"""Quality rules: a table of thresholds compiled into one projection.

Texts are measured with built-in functions only.  A rule names a measure and
the range that good texts keep to; `compile_rules` turns the whole table into
one boolean column.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.llm.common import WORD


class Rule(NamedTuple):
    measure: str
    least: float | None = None
    most: float | None = None


#: Texts outside these ranges are unfit whatever else holds.
BASE = (Rule("n_words", least=50), Rule("repeat_share", most=0.5))
#: The further ranges of running prose.
PROSE = (
    Rule("mean_word_length", least=2, most=15),
    Rule("symbol_share", most=0.1),
    Rule("stop_word_share", least=0.02),
    Rule("dup_line_share", most=0.5),
)
#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "que",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "nicht",
    "el", "los", "las", "y", "por", "con", "para", "se", "del", "es",
)
SYMBOLS = "#*$%&|<>"


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """True where every measure lies in its range; an undefined measure passes."""
    fits = F.lit(True)
    for rule in rules:
        value = F.col(rule.measure)
        if rule.least is not None:
            fits = fits & F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            fits = fits & F.coalesce(value <= rule.most, F.lit(True))
    return fits


def measure(docs: DataFrame, window: int = 3) -> DataFrame:
    """Add the measures that rules can name to `docs`; a null text counts as empty.

    n_repeat_words counts the words that lie in a window of `window` words
    found twice or more.  Each window becomes one number, its hash above and
    its place below; sorted, equal windows stand together.
    """
    text = F.coalesce("text", F.lit(""))
    # as many low bits as the number of words needs hold the place
    places = F.expr("shiftleft(1L, length(bin(size(_words)))) - 1L")
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_words") - window),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(window)]).bitwiseAND(F.bitwise_not("_places")).bitwiseOR(i.cast("long")),
    )
    same = lambda x, y: F.coalesce(x.bitwiseXOR(y).bitwiseAND(F.bitwise_not("_places")) == 0, F.lit(False))
    repeated = F.filter("_windows", lambda x, i: same(x, F.get("_windows", i + 1)) | same(x, F.get("_windows", i - 1)))
    covered = F.transform("_repeated", lambda x, i: F.least(F.lit(window).cast("long"), F.coalesce(F.get("_repeated", i + 1) - x, F.lit(window).cast("long"))))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    ratio = lambda a, b: F.try_divide(F.col(a), F.col(b))
    return (
        docs.withColumn("_words", F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)))
        .withColumns({"_places": places, "_lines": lines})
        .withColumn("_windows", F.when(F.size("_words") >= window, F.sort_array(windows)))
        .withColumn("_repeated", F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.col("_places")))))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.concat_ws("", "_words")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
                "_n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long")),
                "_n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))),
            }
        )
        .withColumns(
            {
                "repeat_share": ratio("n_repeat_words", "n_words"),
                "mean_word_length": ratio("word_chars", "n_words"),
                "symbol_share": ratio("n_symbols", "word_chars"),
                "stop_word_share": ratio("_n_stop_words", "n_words"),
                "dup_line_share": ratio("n_dup_lines", "_n_lines"),
            }
        )
    )


def judge(docs: DataFrame, base: tuple[Rule, ...] = BASE, rules: tuple[Rule, ...] = PROSE) -> DataFrame:
    """Per document its measures, base_failed and kept; empty texts fail.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and the ratios that the rules use.
    """
    ratios = list(dict.fromkeys(r.measure for r in (*base, *rules) if r.measure != "n_words"))
    return measure(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~compile_rules(base)).alias("base_failed"),
        (compile_rules(base) & compile_rules(rules)).alias("kept"),
        *ratios,
    )


def keep_good(docs: DataFrame, base: tuple[Rule, ...] = BASE, rules: tuple[Rule, ...] = PROSE) -> DataFrame:
    """The documents that pass all rules, with all their own columns."""
    rows = measure(docs.select("text", F.struct("*").alias("_row")))
    # a filter is not pushed below a projection that numbers its rows; pushed
    # down, it would work out the measures anew for every word
    rows = rows.withColumn("_at", F.monotonically_increasing_id())
    return rows.where(compile_rules(base) & compile_rules(rules) & (F.col("_at") >= 0)).select("_row.*")
