"""Persons who hold several accounts, found by how much each agreement between two accounts is worth.

Accounts that agree in an email address, or in two of phone, birth date and postal code, are
candidates. Expectation-maximisation over the patterns of agreement learns how often the fields of
one person's accounts agree; how often those of two strangers do is counted over all accounts. The
logarithms of these odds add up to the evidence that two accounts belong together, against the small
share of all pairs that do.

In each block of candidates every account is compared with the first one only, so the comparisons
grow with the accounts, not with the square of a block. Blocks are formed with and without the
gender, which keeps members of one household apart.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.text import is_blank, strip
from leadlens.operators.activation import materialize
from leadlens.operators.staging import first_rows

FIELDS = ("email", "phone", "birth_date", "postal_code", "gender")
PAIRS = (("phone", "birth_date"), ("phone", "postal_code"), ("birth_date", "postal_code"))
BLOCKS = (("email",), *PAIRS, *[(*pair, "gender") for pair in PAIRS])
NO_DATES = ("0000-00-00", "inconnue")  # what exports hold for an unknown birth date


def account_records(people: DataFrame) -> DataFrame:
    """One row per person key with the fields that tell persons apart."""
    return first_rows(people).select(F.col("_key").alias("person_id"), *[F.col(f"_row.{c}").alias(c) for c in (*FIELDS, "region", "acquisition_source")])


def _chance_agreement(accounts: DataFrame) -> dict[str, float]:
    """How likely two different accounts hold the same value, per field."""
    values = accounts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in FIELDS])).alias("f")).select("f.*")
    counts = values.where("value is not null").groupBy("field", "value").agg(F.count("*").cast("double").alias("n"))
    rows = counts.groupBy("field").agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("n") - 1)).alias("same")).collect()
    return {r.field: min(0.999, (r.same + 1) / (r.n * (r.n - 1) + 2)) for r in rows}


def agreement_odds(patterns: dict[str, int], chance: dict[str, float], pairs: float, rounds: int = 50) -> dict[str, float]:
    """The probability that accounts with a pattern of agreement belong to one person.

    A pattern has one character per field: ``1`` equal, ``0`` different, ``-`` unknown in one account.
    """
    # Start from fields that nearly always agree: members of a household are then strangers at first.
    agree, share, found = dict.fromkeys(chance, 0.99), min(0.5, sum(patterns.values()) / 2 / max(pairs, 1)), {}
    for _ in range(rounds):
        for pattern in patterns:
            evidence = math.log(share / (1 - share))
            for field, mark in zip(FIELDS, pattern):
                if mark != "-":
                    same, by_chance = agree[field], chance[field]
                    evidence += math.log(same / by_chance if mark == "1" else (1 - same) / (1 - by_chance))
            found[pattern] = 1 / (1 + math.exp(-max(-500.0, min(500.0, evidence))))
        for at, field in enumerate(FIELDS):
            known = {p: found[p] * n for p, n in patterns.items() if p[at] != "-"}
            if known:
                # A hundred pairs more of the kind expected, so that a few households don't teach that fields differ.
                agree[field] = (sum(w for p, w in known.items() if p[at] == "1") + 99) / (sum(known.values()) + 100)
        share = min(0.5, (sum(found[p] * n for p, n in patterns.items()) + 1e-6) / max(pairs, 1))
    return found


def match_accounts(accounts: DataFrame, least: float = 0.5) -> DataFrame:
    """``person_id`` and ``main_id``, the smallest key among the accounts judged to be the same person's.

    ``accounts`` has one row per key and the columns of :func:`account_records`. Null, blank and
    placeholder values never agree. Keys are no evidence.
    """
    clean = lambda c: F.when(~is_blank(F.col(c)) & ~F.col(c).isin(*NO_DATES), strip(F.col(c))).alias(c)
    accounts = materialize(accounts.select("person_id", *map(clean, FIELDS)))
    record = F.struct("person_id", *FIELDS)
    keys = [F.when(F.concat(*block).isNotNull(), F.concat_ws("\x1f", F.lit(str(i)), *block)) for i, block in enumerate(BLOCKS)]
    blocks = materialize(accounts.select(record.alias("own"), F.explode(F.array_compact(F.array(*keys))).alias("block")))
    firsts = materialize(blocks.groupBy("block").agg(F.min("own").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marks = [F.when(F.col(f"own.{c}").isNull() | F.col(f"first.{c}").isNull(), "-").when(F.col(f"own.{c}") == F.col(f"first.{c}"), "1").otherwise("0") for c in FIELDS]
    candidates = blocks.join(firsts, "block").where("own.person_id != first.person_id").select(
        F.col("own.person_id").alias("a"), F.col("first.person_id").alias("b"), F.concat(*marks).alias("pattern"))
    candidates = materialize(candidates.distinct())
    patterns = {r.pattern: r["count"] for r in candidates.groupBy("pattern").count().collect()}  # at most 3 per field
    total = accounts.count()
    odds = agreement_odds(patterns, _chance_agreement(accounts), total * (total - 1) / 2) if patterns else {}
    same = candidates.where(F.col("pattern").isin([p for p, chance in odds.items() if chance >= least]))
    return accounts.select("person_id").join(_smallest_reachable(same), "person_id", "left").select("person_id", F.coalesce("main_id", "person_id").alias("main_id"))


def _smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest key reachable from each linked account. Persons hold few accounts, so few rounds do."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")))
    found = materialize(both.groupBy(F.col("a").alias("person_id")).agg(F.min(F.least("a", "b")).alias("main_id")))
    while True:
        near = both.join(found.select(F.col("person_id").alias("b"), F.col("main_id").alias("other")), "b").groupBy(F.col("a").alias("person_id")).agg(F.min("other").alias("other"))
        moved = materialize(found.join(near, "person_id").select("person_id", F.least("main_id", "other").alias("main_id"), (F.col("other") < F.col("main_id")).alias("moved")))
        found = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return found
