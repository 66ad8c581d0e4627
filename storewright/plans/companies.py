"""Company names that are spellings of one company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewright.operators.components import connected_components
from storewright.plans.gold import company_names

#: Legal forms that say nothing about which company is meant.
LEGAL_FORMS = ("ltd", "inc", "llc", "gmbh", "sa")
#: Forms shorter than this only match when they are equal.
LEAST_LETTERS = 8


def company_form(name: Column) -> Column:
    """A name reduced to its lower-cased letters, marks and digits, without a closing legal form."""
    words = F.transform(F.split(F.lower(name), r"(?U)[\s\x1c-\x1f]+"), lambda word: F.regexp_replace(word, r"[^\p{L}\p{M}\p{Nd}]", ""))
    words = F.filter(words, lambda word: word != "")
    closing = (F.size(words) > 1) & F.try_element_at(words, F.lit(-1)).isin(*LEGAL_FORMS)
    return F.array_join(F.when(closing, F.slice(words, 1, F.size(words) - 1)).otherwise(words), "")


def one_letter_apart(forms: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of forms of which one has a letter more, or two neighbouring letters swapped.

    Every form is joined with what it becomes when one letter is taken out or
    two are swapped. That is about two rows a letter, and no form meets more
    others than it matches.
    """
    long = forms.where(F.length("form") >= LEAST_LETTERS).select("form")
    at = lambda i, n=1: F.substring("form", i, n)
    each = long.select("form", F.explode(F.sequence(F.lit(1), F.length("form"))).alias("i"))
    i = F.col("i")
    before, first, second = at(F.lit(1), i - 1), at(i), at(i + 1)
    shorter = F.when(first.rlike(r"\p{L}"), F.concat(before, at(i + 1, F.length("form"))))
    swapped = F.when(first.rlike(r"\p{L}") & second.rlike(r"\p{L}"), F.concat(before, second, first, at(i + 2, F.length("form"))))
    changed = each.select(F.col("form").alias("a"), F.explode(F.array(shorter, swapped)).alias("form")).where("form IS NOT NULL AND form != a")
    return changed.join(long, "form").select("a", F.col("form").alias("b")).distinct()


def match_companies(games: DataFrame) -> DataFrame:
    """Each developer or publisher name with its company's most used name and its own number of games.

    Names are one company when their forms are equal or one letter apart, or
    when other names link them so. Names without letters or digits stand alone.
    """
    used = company_names(games, "developers").unionByName(company_names(games, "publishers"))
    names = used.distinct().groupBy("name").agg(F.count(F.lit(1)).alias("games")).withColumn("form", company_form(F.col("name")))
    linked = connected_components(one_letter_apart(names.select("form").distinct()))
    alone = F.col("form") == ""
    company = F.struct(alone, F.when(alone, F.col("name")).otherwise(F.coalesce("component", "form")))
    grouped = names.join(linked.withColumnRenamed("node", "form"), "form", "left").withColumn("company", company)
    best = grouped.groupBy("company").agg(F.min_by("name", F.struct(-F.col("games"), F.col("name"))).alias("company_name"))
    return grouped.join(best, "company").select("name", "company_name", "games")
