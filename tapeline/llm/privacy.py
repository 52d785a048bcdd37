"""Personal data in texts: certain formats, plus weakly supervised spans.

E-mail and IP addresses, card and phone numbers are recognised by format. Other
strings that may be private (credentials, account numbers) have no certain
format, so several labelers vote on each: the string's shape, a gazetteer of
words that announce private data, the punctuation around it and its mix of
characters. Expectation-maximisation estimates from all votes how reliable each
labeler is, and the resulting probabilities train the classifier that decides.
Votes take few distinct patterns, so the corpus is summed up in one
aggregation and both models are fitted on that small table of counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.text import bind, running_totals

#: Formats by kind, in report order. Possessive quantifiers keep the match the same and long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

#: Strings that may be private: long tokens of letters and digits, and digit groups of seven digits or more.
#: A token has = only as padding at its end, so in name=value the name stands before the value.
PART = "[A-Za-z0-9_/+-]"
END = "(?![A-Za-z0-9_/+=-])"
TOKEN = rf"(?<!{PART})(?:{PART}{{16,}}+(?:={{1,2}}{END})?|{PART}{{15}}={END}|{PART}{{14}}=={END})"
NUMBER = r"(?<![A-Za-z0-9])[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])"

KINDS = ("email", "ip", "card", "phone", "secret", "number")

#: Words that announce a credential or a personal number.
ANNOUNCING = (
    "token", "key", "secret", "password", "passwd", "pwd", "bearer", "credential", "auth",
    "phone", "tel", "fax", "mobile", "call", "account", "iban", "passport", "ssn", "card",
)
ANNOUNCED = rf"(?i)(?<![a-z])(?:{'|'.join(ANNOUNCING)})[^a-z0-9]{{0,4}}$"

#: Characters before a string that the labelers look at.
CONTEXT = 24

LABELERS = ("shape", "gazetteer", "context", "mix")

SPAN = "struct<start:bigint,end:bigint,found:string,before:string>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches in text order: start and end (code points), string, and what stands before.

    The text between matches gives their positions, so the text is scanned twice
    where there is a match and once elsewhere. What stands before a match can
    include the match before it, such as a long name in name=value.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(gaps: Column, strings: Column) -> Column:
        steps = F.transform(strings, lambda s, i: (F.length(F.get(gaps, i)) + F.length(s)).cast("bigint"))
        return bind(running_totals(steps), lambda ends: F.transform(strings, lambda s, i: F.struct(
            (F.get(ends, i) - F.length(s)).alias("start"), F.get(ends, i).alias("end"), s.alias("found"),
            F.right(F.concat(F.coalesce(F.get(strings, i - 1), F.lit("")), F.get(gaps, i)), F.lit(CONTEXT)).alias("before"),
        )))

    spans = bind(F.split(text, pattern), lambda gaps: bind(found, lambda strings: placed(gaps, strings)))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True where the digits' weighted sum ends in 0: every second digit from the right counts double, less 9 if over 9."""
    at = lambda i: F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 0, at(i)).otherwise(at(i) * 2 - F.when(at(i) > 4, 9).otherwise(0))
    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0


def certain_spans(text: Column) -> dict[str, Column]:
    """Spans by kind whose format alone decides."""
    count = lambda s: F.length(_digits(s["found"]))
    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda s: s["found"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.filter(matches(text, CARD), lambda s: count(s).between(16, 19) & _luhn(_digits(s["found"]))),
        "phone": F.filter(matches(text, PHONE), lambda s: count(s).between(8, 15)),
    }


def _votes(s: Column, kind: str) -> Column:
    """What each labeler says of a span: 1 private, 0 not, null no opinion."""
    found, before = s["found"], s["before"]
    say = lambda private, harmless: F.when(private, 1).when(harmless, 0)
    announced = before.rlike(ANNOUNCED)
    assigned = before.rlike(r"[=:]\s*[\"']?$")
    if kind == "secret":
        shape = say(found.rlike("^(?:[0-9a-fA-F]{32,}|(?:sk|pk|ghp|AKIA|xox[a-z])[-_A-Za-z0-9]+)$"), found.rlike("[-_/]"))
        switches = F.length(F.regexp_replace(found, "[a-zA-Z]+|[0-9]+|[^a-zA-Z0-9]+", "x"))
        mix = say(switches * 4 > F.length(found), switches < 4)
    else:
        shape = say(found.rlike(r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})$"),
                    found.rlike("^[0-9]+$"))
        mix = say(F.lit(False), F.size(F.array_distinct(F.split(_digits(found), ""))) < 4)
    return F.struct(shape.alias("shape"), say(announced, ~before.rlike("[a-zA-Z]")).alias("gazetteer"),
                    say(assigned, before.rlike(r"[a-zA-Z,.]\s*$")).alias("context"), mix.alias("mix"))


def possible_spans(text: Column, certain: Column) -> Column:
    """Strings that may be private and overlap no certain span, each with its kind and votes."""
    apart = lambda s: ~F.exists(certain, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))
    voted = lambda kind, spans: F.transform(F.filter(spans, apart), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), _votes(s, kind).alias("votes")))
    mixed = lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[a-zA-Z]")
    tokens = F.filter(matches(text, TOKEN), mixed)
    return F.concat(voted("secret", tokens), voted("number", matches(text, NUMBER)))


def marked(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (the input row), ``text``, ``certain`` (a struct of span arrays by kind) and ``possible`` spans."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    spans = whole.select("*", F.struct(*[c.alias(k) for k, c in certain_spans(F.col("text")).items()]).alias("certain"))
    every = F.concat(*[F.col(f"certain.{k}") for k in KINDS[:4]])
    return spans.withColumn("possible", bind(every, lambda c: possible_spans(F.col("text"), c)))


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds that a span is private: a start value by kind, plus a weight for each labeler's vote."""

    start: dict[str, float]
    weights: dict[tuple[str, str, int | None], float]

    def accepts(self, span: Column) -> Column:
        """True where private is likelier than not."""
        total = F.lit(0.0)
        for kind in self.start:
            mine = F.lit(self.start[kind])
            for name in LABELERS:
                vote = span["votes"][name]
                w = {v: F.lit(self.weights[kind, name, v]) for v in (0, 1, None)}
                mine = mine + F.when(vote == 1, w[1]).when(vote == 0, w[0]).otherwise(w[None])
            total = F.when(span["kind"] == kind, mine).otherwise(total)
        return total > 0


def estimate(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a vote pattern means private, by expectation-maximisation over pattern counts.

    Each labeler has a rate of voting 1 among private and among harmless spans.
    Both start from a labeler that is right four times in five, and that belief
    keeps the weight of ``prior`` spans, so a corpus in which all spans are
    alike doesn't turn the classes around.
    """
    prior, share = 10.0, 0.5
    rate = {(name, private): 0.8 if private else 0.2 for name, private in product(range(len(LABELERS)), (True, False))}
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        for votes in counts:
            odds = math.log(share / (1 - share))
            for name, vote in enumerate(votes):
                if vote is not None:
                    yes, no = rate[name, True], rate[name, False]
                    odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            belief[votes] = 1 / (1 + math.exp(-odds))
        total = sum(counts.values())
        share = (sum(n * belief[v] for v, n in counts.items()) + prior / 2) / (total + prior)
        for name, private in rate:
            weigh = {v: n * (belief[v] if private else 1 - belief[v]) for v, n in counts.items() if v[name] is not None}
            ones = sum(w for v, w in weigh.items() if v[name] == 1)
            rate[name, private] = (ones + prior * (0.8 if private else 0.2)) / (sum(weigh.values()) + prior)
    return belief


def train(counts: dict[str, dict[tuple, int]]) -> SpanClassifier:
    """The final classifier from vote pattern counts by kind: how much likelier each vote is among private spans.

    A labeler without an opinion is evidence too, which the estimated
    reliabilities alone leave out.
    """
    start, weights = {}, {}
    for kind in KINDS[4:]:
        seen = counts.get(kind, {})
        belief = estimate(seen)
        private = 1 + sum(n * belief[v] for v, n in seen.items())
        harmless = 1 + sum(n * (1 - belief[v]) for v, n in seen.items())
        start[kind] = math.log(private / harmless)
        for i, name in enumerate(LABELERS):
            for vote in (0, 1, None):
                yes = 1 / 3 + sum(n * belief[v] for v, n in seen.items() if v[i] == vote)
                no = 1 / 3 + sum(n * (1 - belief[v]) for v, n in seen.items() if v[i] == vote)
                weights[kind, name, vote] = math.log(yes / private) - math.log(no / harmless)
    return SpanClassifier(start, weights)


def fit(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Fit the classifier on the votes over all texts; at most 81 patterns per kind reach the driver."""
    # Outer, since explode adds a filter on the array that would find all spans twice.
    span = marked(docs, text).select(F.explode_outer("possible").alias("s")).where("s is not null")
    groups = span.groupBy("s.kind", *[F.col(f"s.votes.{n}").alias(n) for n in LABELERS]).count().collect()
    counts: dict[str, dict[tuple, int]] = {}
    for row in groups:
        counts.setdefault(row["kind"], {})[tuple(row[n] for n in LABELERS)] = row["count"]
    return train(counts)


def private_spans(docs: DataFrame, classifier: SpanClassifier, text: str = "text") -> DataFrame:
    """``doc`` (the input row), ``text`` and ``spans``: arrays of (start, end), ends exclusive, by kind.

    Positions count code points and each array is in text order. A null text
    counts as empty; every input row gives one row.
    """
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    found = marked(docs, text)
    accepted = lambda kind: F.filter("possible", lambda s: (s["kind"] == kind) & classifier.accepts(s))
    spans = [bare(F.col(f"certain.{k}")).alias(k) for k in KINDS[:4]] + [bare(accepted(k)).alias(k) for k in KINDS[4:]]
    return found.select("doc", "text", F.struct(*spans).alias("spans"))


def span_text(kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of the given kinds as ``kind:start:end``, joined by commas."""
    named = lambda k: F.transform(F.col(f"spans.{k}"), lambda s: F.concat_ws(":", F.lit(k), s["start"], s["end"]))
    return F.array_join(F.concat(*[named(k) for k in kinds]), ",")


def redact(docs: DataFrame, classifier: SpanClassifier, text: str = "text") -> DataFrame:
    """The documents with every private span replaced by its kind in brackets; overlapping spans become one.

    All rows and columns stay; a null text stays null.
    """
    named = lambda k: F.transform(F.col(f"spans.{k}"), lambda s: F.struct(s["start"], s["end"], F.lit(k).alias("kind")))
    spans = F.array_sort(F.concat(*[named(k) for k in KINDS]))
    part = lambda start, end: F.substr(F.col("text"), (start + 1).cast("int"), (end - start).cast("int"))
    empty = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit("").alias("out"))
    cut = F.aggregate(spans, empty, lambda done, s: F.struct(
        F.greatest(done["end"], s["end"]).alias("end"),
        F.when(s["start"] < done["end"], done["out"])
        .otherwise(F.concat(done["out"], part(done["end"], s["start"]), F.lit("["), s["kind"], F.lit("]"))).alias("out"),
    ), lambda done: F.concat(done["out"], part(done["end"], F.length("text").cast("bigint"))))
    private = F.col("doc")[text].isNotNull() & (F.size(spans) > 0)
    found = private_spans(docs, classifier, text)
    return found.select(*[
        (F.when(private, cut).otherwise(F.col("doc")[c]) if c == text else F.col("doc")[c]).alias(c) for c in docs.columns
    ])
