"""Replacing personal data by pseudonyms of the same format, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.expressions import let
from cardsieve.llm.documents import with_struct_fields
from cardsieve.llm.feistel import permute
from cardsieve.llm.personal_data import PII_TYPES, PiiType, replace_matches
from cardsieve.schema import require_columns

# Every kind of value has one of these, and many texts can be passed over for lack of any.
_PII_PREFILTER_PATTERN = r"[\d@]|AKIA"
# A value is not part of a longer word or number, though a date may run on into its time of day.
_BEFORE = r"(?<![A-Za-z\d])"
_AFTER = r"(?:(?![A-Za-z\d])|(?=T\d\d:))"


def pseudonymize(
    documents: DataFrame,
    key: str,
    kinds: Sequence[PiiType] = PII_TYPES,
    restore: bool = False,
) -> DataFrame:
    """Replace every valid value of the ``kinds`` in ``text`` by its pseudonym under ``key``.

    A pseudonym has the length and punctuation of its value and passes the same checks. It is a
    keyed permutation of the value, so equal values stay equal in all documents, however they are
    grouped or a date is written, and different ones stay different. With ``restore`` the same key
    brings the values back. Numbers that fail their check digits and impossible dates stay as they
    are. So do a card's first digit, a phone's country code, an IBAN's letters and an e-mail domain.

    Returns all rows and columns, with the new ``text`` and with ``n_pseudonyms`` and the list of
    ``pseudonyms``, which replace any columns of those names. A null text stays null, equal texts
    get equal results, and an empty table gives an empty result. Nothing is shuffled. Whoever can
    read the query plan can restore the values, since it holds a digest of the key.
    """
    if not key or not kinds:
        raise ValueError("pseudonyms need a key and at least one kind of value")
    require_columns(documents, "text")
    pattern = f"{_BEFORE}(?:{'|'.join(kind.pattern for kind in kinds)}){_AFTER}"
    text = F.col("text").cast("string")

    def rewrite(replacements: Column) -> Column:
        rewritten = replace_matches(text, pattern, replacements["value"])
        made = F.filter(replacements, lambda each: each["kind"].isNotNull())
        return F.struct(
            F.when(F.size(made) > 0, rewritten).otherwise(text).alias("text"),
            F.size(made).cast("bigint").alias("n_pseudonyms"),
            made.alias("pseudonyms"),
        )

    searched = F.when(text.rlike(_PII_PREFILTER_PATTERN), text).otherwise("")
    candidates = F.regexp_extract_all(searched, F.lit(pattern), 0)
    replacements = F.transform(
        candidates, lambda value: _replace(value, kinds, key, restore)
    )
    return with_struct_fields(documents, let(replacements, rewrite))


def _replace(
    value: Column, kinds: Sequence[PiiType], key: str, restore: bool
) -> Column:
    """A candidate's ``kind`` and new ``value``; no kind and the old value if it is not valid."""

    def of_kind(name: Column) -> Column:
        def for_kind(expression: Callable[[PiiType], Column]) -> Column:
            return F.coalesce(
                *(F.when(name == kind.name, expression(kind)) for kind in kinds)
            )

        digits = let(
            for_kind(lambda kind: kind.split(value)),
            lambda old: permute(old["digit"], old["radix"], name, key, restore),
        )
        pseudonym = let(
            digits, lambda new: for_kind(lambda kind: kind.join(value, new))
        )
        new_value = F.when(name.isNotNull(), pseudonym).otherwise(value)
        return F.struct(name.alias("kind"), new_value.alias("value"))

    names = [
        F.when(
            value.rlike(f"^(?:{kind.pattern})$"),
            F.when(kind.is_valid(value), kind.name),
        )
        for kind in kinds
    ]
    return let(F.coalesce(*names), of_kind)
