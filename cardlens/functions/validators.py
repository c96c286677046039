"""Format validators for user input. Each returns false rather than null for a null value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stored phone format, and the minimal substring that an email address must contain.
# Neither pattern has nested quantifiers, so both run in linear time on input of any length.
PHONE_PATTERN = r"\A\([0-9]{3}\)[0-9]{3}-[0-9]{4}\z"
EMAIL_PATTERN = r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z|]{2}"
WHOLE_EMAIL_PATTERN = (
    r"\A[A-Za-z0-9._+-]*[A-Za-z0-9]@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}\z"
)


def _matches(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(pattern), F.lit(False))


def is_digits(
    text: Column, min_length: int = 1, max_length: int | None = None
) -> Column:
    """Check that the text contains only ASCII digits and its length is in the given range."""
    return _matches(
        text, rf"\A[0-9]{{{min_length},{'' if max_length is None else max_length}}}\z"
    )


def is_card_number(text: Column) -> Column:
    """Check that the text is exactly sixteen digits."""
    return is_digits(text, 16, 16)


def is_zip_code(text: Column) -> Column:
    """Check that the text is one to five digits."""
    return is_digits(text, 1, 5)


def is_phone(text: Column) -> Column:
    """Check that the entire text matches ``(ddd)ddd-dddd``."""
    return _matches(text, PHONE_PATTERN)


def is_email(text: Column, strict: bool = False) -> Column:
    """Check that the text contains an email address; ``strict`` requires a full match."""
    return _matches(text, WHOLE_EMAIL_PATTERN if strict else EMAIL_PATTERN)
