"""Find personal data in texts with DataFrame functions alone.

Mail and network addresses, card and phone numbers have forms that a pattern decides.
Credentials have none: any run of letters and digits may be one.  Labelers vote on those
runs: patterns of known keys and digests, a gazetteer of words that name credentials, and
the characters around them.  No run needs to be labelled by hand: expectation-maximisation
over the counts of the votes estimates how reliable each labeler is and how likely each
pattern of votes means a credential, and with those likelihoods as weights a naive Bayes
classifier of the runs themselves is trained, which decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

#: The kinds with a form, in the order in which they are listed at one place of a text.
KINDS = ("email", "ip", "card", "phone")
CREDENTIAL = "credential"

# Possessive quantifiers never match less here and keep long runs linear; an address can
# begin only where a run of its characters begins or where the address before it has ended.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_RUN = r"(?<![A-Za-z0-9@._%+-])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{10,}+(?!@)"
_BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.(?!$)|$)){4}$"

#: Words that name a credential before it.
GAZETTEER = ("password", "passwd", "pwd", "token", "secret", "key", "apikey", "credential")

_SPAN = "struct<start: long, kind: int, end: long>"
_CANDIDATE = "struct<start: long, end: long, known: int, named: int, assigned: int, mixed: int, size: int, digits: int, case: int>"


def _each_match(text: Column, pattern: str, result: str, describe: Callable[[Column, Column, Column, Column], Column],
                keep: Callable[[Column], Column]) -> Column:
    """What ``describe`` makes of (start, end, match, text before it) for each match that ``keep`` accepts."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda before, match: F.struct(before.alias("before"), match.alias("match")))
    none = F.array().cast(f"array<{result}>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        one = F.array(describe(start, end, piece["match"], piece["before"]).cast(result))
        kept = F.when(piece["match"].isNotNull() & keep(piece["match"]), F.concat(state["found"], one)).otherwise(state["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(none)


def _digit_count(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


def _passes_luhn(match: Column) -> Column:
    """Whether every second digit from the right, doubled and summed by its digits, and the rest add up to tens."""
    digits = F.transform(F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), F.lit(0)), lambda d: d.cast("int"))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + d) % 10 == 0


def formed_spans(text: Column) -> dict[str, Column]:
    """For each of :data:`KINDS` the spans in ``text`` (code points, end exclusive)."""
    accepted = {
        "email": (_EMAIL, lambda m: F.lit(True)),
        "ip": (_IP, lambda m: m.rlike(_BYTE_PARTS)),
        "card": (_CARD, lambda m: F.when(_digit_count(m).between(14, 19), _passes_luhn(m)).otherwise(False)),
        "phone": (_PHONE, lambda m: _digit_count(m).between(10, 15)),
    }
    return {kind: _each_match(text, pattern, _SPAN,
                              lambda start, end, m, before, k=k: F.struct(start, F.lit(k), end), keep)
            for k, (kind, (pattern, keep)) in enumerate(accepted.items())}


def _votes_and_form(start: Column, end: Column, run: Column, before: Column) -> Column:
    """A run's place, the labelers' votes (known, named, assigned, mixed) and its form (size, digits, case)."""
    context = F.lower(F.right(before, F.lit(24)))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("int")
    digits = F.length(F.regexp_replace(run, "[^0-9]", "")) / F.length(run)
    return F.struct(
        start, end,
        flag(run.rlike(r"^(?:AKIA[0-9A-Z]{16}|(?:[0-9a-f]{2}){8,32})$")),
        flag(context.rlike(rf"(?:{'|'.join(GAZETTEER)})[^a-z]{{0,6}}$")),
        flag(context.rlike(r"[=:]\s*[\"']?$")),
        flag(run.rlike(r"(?:[0-9]+[A-Za-z]+){3}")),
        F.least(F.floor(F.length(run) / 4), F.lit(12)), F.floor(digits * 4),
        flag(run.rlike("[a-z]")) + 2 * flag(run.rlike("[A-Z]")))


LABELERS = ("known", "named", "assigned", "mixed")
FORM = ("size", "digits", "case")


def estimate_reliability(votes: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each pattern of votes means yes, by expectation-maximisation over the patterns' counts.

    It starts from labelers that are right four times in five; counts of one keep every
    estimate off 0 and 1, also when there are few runs or none.
    """
    n = len(next(iter(votes), ()))
    prior, hit, false = 0.5, [0.8] * n, [0.2] * n
    likely: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for v in votes:
            yes, no = prior, 1 - prior
            for i, x in enumerate(v):
                yes *= hit[i] if x else 1 - hit[i]
                no *= false[i] if x else 1 - false[i]
            likely[v] = yes / (yes + no)
        yes = sum(c * likely[v] for v, c in votes.items())
        no = sum(votes.values()) - yes
        prior = (yes + 1) / (yes + no + 2)
        hit = [(sum(c * likely[v] for v, c in votes.items() if v[i]) + 4) / (yes + 5) for i in range(n)]
        false = [(sum(c * (1 - likely[v]) for v, c in votes.items() if v[i]) + 1) / (no + 5) for i in range(n)]
    return likely


def train_span_classifier(runs: DataFrame) -> dict[str, dict[int, float]]:
    """Log odds of each vote and form, and of all runs (under ``""``), from the columns of ``runs``.

    Only the counts of the few thousand possible patterns reach the driver.
    """
    counted = [(tuple(r[:-1]), r[-1]) for r in runs.groupBy(*LABELERS, *FORM).count().collect()]
    votes: dict[tuple[int, ...], int] = {}
    for pattern, n in counted:
        votes[pattern[:len(LABELERS)]] = votes.get(pattern[:len(LABELERS)], 0) + n
    likely = estimate_reliability(votes)
    sums: dict[str, dict[int, list[float]]] = {name: {} for name in ("", *LABELERS, *FORM)}
    for pattern, n in counted:
        p = likely[pattern[:len(LABELERS)]]
        for name, value in zip(("", *LABELERS, *FORM), (0, *pattern)):
            at = sums[name].setdefault(value, [1.0, 1.0])
            at[0] += n * p
            at[1] += n * (1 - p)
    yes, no = sums[""].get(0, [1.0, 1.0])
    odds = {name: {v: math.log(a / yes) - math.log(b / no) for v, (a, b) in by.items()} for name, by in sums.items() if name}
    return odds | {"": {0: math.log(yes / no)}}


def _is_credential(run: Column, odds: dict[str, dict[int, float]]) -> Column:
    score = F.lit(odds[""][0])
    for name in (*LABELERS, *FORM):
        for value, weight in odds[name].items():
            score = score + F.when(run[name] == value, F.lit(weight)).otherwise(F.lit(0.0))
    return score > 0


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``email``, ``ip``, ``card``, ``phone`` and ``credential``: arrays of spans in ``text``.

    A span has ``start``, ``kind`` and ``end``.  A null or empty text has none.  Documents
    stay where they are; columns with those names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    candidates = _each_match(text, _RUN, _CANDIDATE, _votes_and_form, lambda run: F.lit(True))
    odds = train_span_classifier(documents.select(F.explode(candidates).alias("r")).select("r.*"))
    spans = formed_spans(text)
    kept = documents.drop(*KINDS, CREDENTIAL, "_runs").withColumns({**spans, "_runs": candidates})

    def apart(run: Column) -> Column:
        return ~F.exists(F.concat(*KINDS), lambda s: (s["start"] < run["end"]) & (run["start"] < s["end"]))

    found = F.filter("_runs", lambda run: _is_credential(run, odds) & apart(run))
    as_spans = F.transform(found, lambda run: F.struct(run["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), run["end"].alias("end")))
    return kept.withColumn(CREDENTIAL, as_spans).drop("_runs")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*KINDS, CREDENTIAL)])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with ``[kind]`` in the place of each span; overlapping spans become one."""
    names = F.array(*[F.lit(k) for k in (*KINDS, CREDENTIAL)])

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit("["), names[s["kind"]], F.lit("]")))
                        .otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(F.array_sort(spans), start, step, lambda s: F.concat(
        s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, a digest of the formed spans, and all spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    formed = F.concat(*KINDS)
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(formed).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat(formed, CREDENTIAL)).alias("spans"))
