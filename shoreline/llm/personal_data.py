"""Personal data found by labelers that vote, with reliabilities learned from the corpus.

Patterns propose candidate spans. Labelers of three kinds then vote on each
candidate: checks of its form, word lists (known domains, card and country
prefixes), and the words before it. Nobody labels spans by hand:
expectation-maximisation estimates how reliable each labeler is from the
patterns of agreement, and a span classifier is trained on the resulting
probabilities. Everything runs on built-in expressions; only the counts of vote
patterns, whose number does not depend on the corpus, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.llm.spans import find_spans

# Patterns that always count, as far as their check holds.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser patterns, which count only if the trained classifier says so.
LOOSE = {
    "local_phone": r"(?<![0-9(+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9.-])",
    "national_id": r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9.-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])",
}
KINDS = [*BASE, *LOOSE]

DOMAIN_ENDINGS = ["com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "eu"]
CARD_PREFIX = "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
COUNTRY_PREFIX = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
CUE = (r"(?i)\b(?:e-?mail|mail|contact|phone|tel|call|fax|mobile|cell|whatsapp|card|visa|mastercard|iban|account|ssn|"
       r"social security|ip|address|reach|kontakt|telefon|correo|courriel)\b")
COUNTER_CUE = r"(?i)\b(?:version|release|isbn|issn|doi|order|invoice|part|serial|section|chapter|figure|table|page)\b"
SPAN = "array<struct<start:bigint,rank:int,kind:string,end:bigint,votes:string>>"


def _passes_luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled and summed by digits, makes a multiple of ten."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _well_formed(kind: str, value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "ip": ~F.exists(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^(?:[0-9]{4,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])$")),
        "card": (digits <= 19) & _passes_luhn(value),
        "phone": digits.between(9, 15),
    }.get(kind, F.lit(True))


def _votes(kind: str, value: Column, before: Column) -> Column:
    """One character for each labeler: ``+`` personal, ``-`` not, ``0`` no opinion."""
    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, "+").when(no, "-").otherwise("0")

    digits = F.regexp_replace(value, "[^0-9]", "")
    never = F.lit(False)
    form = {"email": vote(value.rlike(r"^[^@]{1,64}@[^@]*[A-Za-z][^@]*$"), F.length(value) > 254),
            "ip": vote(~value.rlike(r"^(?:0|127|255)\."), value.rlike(r"^(?:0|127|255)\.")),
            "national_id": vote(~value.rlike("^(?:000|666|9)|-00-|0000$"), value.rlike("^(?:000|666|9)|-00-|0000$")),
            "local_phone": vote(value.rlike(r"^\(?[2-9]"), value.rlike(r"^\(?[01]")),
            }.get(kind, vote(F.length(digits) >= 9, never))
    listed = {"email": vote(F.substring_index(value, ".", -1).isin(DOMAIN_ENDINGS), never),
              "card": vote(digits.rlike(CARD_PREFIX), ~digits.rlike(CARD_PREFIX)),
              "phone": vote(value.rlike(COUNTRY_PREFIX), ~value.rlike(COUNTRY_PREFIX)),
              }.get(kind, F.lit("0"))
    return F.concat(form, listed, vote(before.rlike(CUE), before.rlike(COUNTER_CUE)))


def candidates(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and the ``candidates`` of every whole text, sorted by start; null counts as empty.

    Loose candidates that touch a base one are left out.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    def found(kind: str, pattern: str) -> Column:
        rank = KINDS.index(kind)
        spans = F.filter(find_spans(content, pattern), lambda s: _well_formed(kind, s["value"]))
        return F.transform(spans, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"],
                                                     _votes(kind, s["value"], s["before"]).alias("votes"))).cast(SPAN)

    placed = docs.select(*keep, F.concat(*[found(k, p) for k, p in BASE.items()]).alias("_base"),
                         F.concat(*[found(k, p) for k, p in LOOSE.items()]).alias("_loose"))
    apart = F.filter("_loose", lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return placed.select(*keep, F.sort_array(F.concat("_base", apart)).alias("candidates"))


@dataclass(frozen=True)
class SpanClassifier:
    """Log odds that a span is personal: a prior for its kind and a weight for each labeler's vote."""

    priors: dict[str, float]
    weights: dict[tuple[int, str], float]

    def log_odds(self, span: Column) -> Column:
        total = F.lit(0.0)
        for kind, value in self.priors.items():
            total = total + F.when(span["kind"] == kind, value).otherwise(0.0)
        for (labeler, vote), value in self.weights.items():
            total = total + F.when(F.substring(span["votes"], labeler + 1, 1) == vote, value).otherwise(0.0)
        return total


def estimate_reliabilities(patterns: dict[tuple[str, str], int], rounds: int = 50) -> dict[tuple[str, str], float]:
    """Chance that a candidate is personal, for each (kind, votes), by expectation-maximisation.

    Starts from the majority vote. Each labeler has its own chance of voting for or
    against personal and other candidates; labelers without an opinion do not count.
    """
    chance = {key: 1 / (1 + math.exp(-(0.5 + key[1].count("+") - 2 * key[1].count("-")))) for key in patterns}
    for _ in range(rounds):
        odds = {}
        for true in (True, False):
            mass = {k: n * (chance[k] if true else 1 - chance[k]) for k, n in patterns.items()}
            for labeler in range(3):
                # Pseudo-counts say that labelers are right more often than wrong.
                votes = {v: sum(m for k, m in mass.items() if k[1][labeler] == v) + (4 if (v == "+") == true else 1)
                         for v in "+-"}
                odds.update({(true, labeler, v): n / sum(votes.values()) for v, n in votes.items()})
        prior = {kind: (sum(n * chance[k] for k, n in patterns.items() if k[0] == kind) + 1)
                 / (sum(n for k, n in patterns.items() if k[0] == kind) + 2) for kind in {k[0] for k in patterns}}
        for key in patterns:
            total = math.log(prior[key[0]] / (1 - prior[key[0]]))
            for labeler, vote in enumerate(key[1]):
                if vote != "0":
                    total += math.log(odds[True, labeler, vote] / odds[False, labeler, vote])
            chance[key] = 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))
    return chance


def train(found: DataFrame) -> SpanClassifier:
    """Train the span classifier on all candidates of a table that ``candidates`` made.

    The expected numbers of personal and other spans for each kind and vote give
    the classifier's log odds. A table without candidates gives one that keeps nothing loose.
    """
    counted = found.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes").count().collect()
    patterns = {(r["kind"], r["votes"]): r["count"] for r in counted}
    chance = estimate_reliabilities(patterns)

    def log_odds(keys: list[tuple[str, str]]) -> float:
        yes, no = (sum(patterns[k] * (chance[k] if true else 1 - chance[k]) for k in keys) + 1 for true in (True, False))
        return math.log(yes / no)

    everything = log_odds(list(patterns))
    return SpanClassifier({kind: log_odds([k for k in patterns if k[0] == kind]) for kind in sorted({k[0] for k in patterns})},
                          {(i, v): log_odds([k for k in patterns if k[1][i] == v]) - everything
                           for i in range(3) for v in "+-" if any(k[1][i] == v for k in patterns)})


def personal_spans(found: Column, classifier: SpanClassifier) -> Column:
    """Base spans, and those loose ones that the classifier takes for personal."""
    return F.filter(found, lambda s: s["kind"].isin(list(BASE)) | (classifier.log_odds(s) > 0))
