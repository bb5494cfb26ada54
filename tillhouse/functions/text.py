"""Text normalisation for labels, payment methods and genders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

_WORD_PATTERN = r"[\p{L}\p{N}]++"
_TOKEN_PATTERN = _WORD_PATTERN + r"|[^\p{L}\p{N}]++"
_TITLE_CASE_PATTERN = r"\A\p{Lu}\p{Ll}*+(?:[ -]\p{Lu}\p{Ll}*+)*+\z"

# Maps lowercase gender values to their canonical labels.
GENDERS = {
    "male": "Male",
    "female": "Female",
    "non binary": "Non-Binary",
    "non-binary": "Non-Binary",
}


def title_case(text: Column) -> Column:
    """Trim, then capitalise each alphanumeric token: ``' IN-STORE'`` becomes ``'In-Store'``.

    Spark's ``initcap`` only treats spaces as word boundaries, so the text is tokenised first.
    Most values are already in title case and skip this. ``transform`` also makes Spark compile
    parsing separately from the later rules, keeping the generated code for both small enough
    for JIT compilation.
    """
    tokens = F.regexp_extract_all(F.trim(text), F.lit(_TOKEN_PATTERN), 0)
    capitalised = F.array_join(F.transform(tokens, _capitalise_token), "")
    return F.when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(capitalised)


def _capitalise_token(run: Column) -> Column:
    return F.when(run.rlike(_WORD_PATTERN), F.initcap(run)).otherwise(run)


def equals_normalised(text: Column, pattern: str) -> Column:
    """Check whether the whole text matches ``pattern``, ignoring case and surrounding spaces."""
    return text.rlike(rf"(?i)\A *{pattern} *\z")


def payment_method(text: Column) -> Column:
    """Title-case a payment method, with special cases for null, Debit Card and PayPal."""
    return (
        F.when(text.isNull(), UNKNOWN)
        .when(equals_normalised(text, " *".join("debitcard")), "Debit Card")
        .when(equals_normalised(text, "paypal"), "PayPal")
        .otherwise(title_case(text))
    )


def translate(text: Column, labels: dict[str, str]) -> Column:
    """Map text to its label, returning null if there is no match."""
    label_map = F.create_map(*[F.lit(item) for pair in labels.items() for item in pair])
    return F.try_element_at(label_map, text)


def gender(text: Column) -> Column:
    """Return the canonical label for a raw gender value, or null if it is not recognised."""
    return translate(F.lower(F.trim(text)), GENDERS)


def join_flag_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none are."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
