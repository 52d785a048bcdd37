"""Rule-based quality filter: a threshold table compiled into one projection.

Texts are measured once (length, symbols, stop words, repeated lines and
repeated passages) and every rule of the table becomes part of one boolean
expression, so the filter adds no shuffle and runs inside the scan's stage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.text import SEPARATORS, bind, words_of

SYMBOLS = "[#*$%&|<>]"

#: Words per window when looking for repeated passages inside a text.
WINDOW = 5

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Danish and
#: Norwegian, Swedish, Finnish, Hungarian, Indonesian, Swahili and Tagalog.
STOP_WORDS = (
    "the of and to in is that for was with "
    "der die und das den von zu mit ist ein "
    "le la les de des et un une du est "
    "que el en los las y por con para es "
    "il di che e per non sono della del "
    "o a do da em um uma os as "
    "het een van op te dat zijn "
    "og i at det er som til på av "
    "och att är för inte "
    "ja on ei että se oli "
    "az és hogy nem egy "
    "yang dan ini itu dengan untuk dari "
    "na ya wa kwa ni "
    "ang ng sa mga ay"
).split()

#: Letters that none of these languages use. A text with more of them than OTHER_LETTERS (a share of its
#: characters) is in another language, whose function words aren't known here.
FOREIGN = r"[\p{L}&&[^\x00-\u00FFŒœŐőŰű]]"
OTHER_LETTERS = 0.02


@dataclass(frozen=True)
class Rule:
    """A text passes when ``measure`` lies in [least, most] or is null; shorter texts than ``from_words`` pass anyway."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 1


#: Thresholds for prose. Short texts may lack stop words by chance, so that rule starts at 50 words.
PROSE_RULES = (
    Rule("word_length", "mean_word_length", least=2.5, most=12.0),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("stop_words", "stop_word_share", least=0.02, from_words=50),
    Rule("repeated_lines", "repeated_line_share", most=0.5),
)


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur more than once, from the windows' hashes in text order.

    Equal windows are neighbours once sorted by hash; the words they cover are
    then summed in text order, so overlapping windows count each word once.
    """
    repeated = bind(
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        lambda s: F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda acc, i: F.struct(
            (i + WINDOW).alias("end"), (acc["words"] + F.least(F.lit(WINDOW), i + WINDOW - acc["end"])).alias("words")
        ),
        lambda acc: acc["words"],
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def measure(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add the struct column ``into`` with the measures of each text.

    Counts (bigint): ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal
    to an earlier line), ``n_repeat_words`` (words in five-word windows found
    twice or more) and ``n_stop_words``. Ratios (double):
    ``mean_word_length``, ``symbols_per_word``, ``stop_word_share`` and
    ``repeated_line_share``, 0 for a text without words; ``stop_word_share`` is null
    where the text's letters show a language without a list of stop words. A
    null text counts as empty. Windows are compared by 64-bit hash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    held = [F.col(f"d.`{c}`") for c in docs.columns if c != into]
    # Each step names a costly array that the next one uses more than once, so it is computed once a row.
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"),
        words_of(body).alias("w"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SEPARATORS}]")).alias("lines"),
        (F.size(F.split(body, SYMBOLS)) - 1).alias("symbols"),
        (F.size(F.split(body, FOREIGN)) - 1).alias("foreign"),
    )
    hashed = split.select("*", F.transform("w", lambda x: F.xxhash64(x)).alias("h"))
    windows = F.transform(
        F.slice("h", 1, F.greatest(F.size("h") - WINDOW + 1, F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get("h", i + k) for k in range(1, WINDOW)]),
    )
    counted = hashed.select("*", windows.alias("windows")).select(
        "d",
        F.size("w").cast("bigint").alias("n_words"),
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        F.col("symbols").cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("bigint").alias("n_repeat_words"),
        F.size(F.filter("w", lambda x: F.lower(x).isin(STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        F.col("foreign"),
        # Filters on the measures would move below this step and compute them anew for each use; a row number stops them.
        F.monotonically_increasing_id().alias("row"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    ratios = [
        share("word_chars", "n_words").alias("mean_word_length"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        F.when(F.col("foreign") <= OTHER_LETTERS * F.col("word_chars"), share("n_stop_words", "n_words")).alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
    ]
    return counted.select(*held, F.when(F.col("row") >= 0, F.struct(*counted.columns[1:-2], *ratios)).alias(into))


def passes(rules: tuple[Rule, ...], measures: str = "measures") -> Column:
    """One boolean expression that is true where a text passes every rule."""
    value = lambda name: F.col(f"{measures}.{name}")
    tests = []
    for rule in rules:
        inside = F.lit(True)
        if rule.least is not None:
            inside &= value(rule.measure) >= rule.least
        if rule.most is not None:
            inside &= value(rule.measure) <= rule.most
        tests.append((value("n_words") < rule.from_words) | F.coalesce(inside, F.lit(True)))
    return reduce(Column.__and__, tests, F.lit(True))


def fails_base(measures: str = "measures") -> Column:
    """True for texts of under ten words, or with over a fifth of their words in repeated windows."""
    value = lambda name: F.col(f"{measures}.{name}")
    return (value("n_words") < 10) | (100 * value("n_repeat_words") > 20 * value("n_words"))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = PROSE_RULES, text: str = "text") -> DataFrame:
    """Documents with ``measures``, ``base_failed`` and ``kept`` (passes the base checks and every rule).

    Every row stays, repeated rows included. Columns of the input with these
    three names are replaced. A null, empty or blank text fails the base checks.
    """
    rest = [c for c in docs.columns if c not in ("measures", "base_failed", "kept") or c == text]
    judged = measure(docs.select(*[F.col(f"`{c}`") for c in rest]), text)
    return judged.withColumn("base_failed", fails_base()).withColumn("kept", ~F.col("base_failed") & passes(rules))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = PROSE_RULES, text: str = "text") -> DataFrame:
    """Only the documents that pass, with the input's columns."""
    measured = measure(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                                   F.col(f"`{text}`").alias("text")))
    return measured.where(~fails_base() & passes(rules)).select("doc.*")
