"""Normalise text to a template of lowercase tokens with number, name and unit placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+|[%°\p{Sc}]"

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units with a regular "s" plural: length, mass, volume, time, currency and others.
COUNTED_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound lb
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro peso rupee
    degree acre hectare watt volt joule calorie
""".split()
# Unit symbols, and units with an irregular plural or no plural.
OTHER_UNITS = """
    mm cm m km inch inches foot feet ft yd mg g kg oz ml sec min hr mph kph
    $ € £ ¥ usd eur yen % percent ° celsius fahrenheit kelvin
""".split()
UNITS = [*COUNTED_UNITS, *(f"{unit}s" for unit in COUNTED_UNITS), *OTHER_UNITS]
# Common sentence starters, which are not treated as names when capitalised.
SENTENCE_STARTERS = """
    after all an and answer are as at be before but by calculate can choose compute did do does
    during each every explain find for from given he her his how if in is it its let my no not of on
    or our question she since so solve some suppose that the their then there these they this those
    to was we were what when where which while who why with write you your
""".split()


def tokenize_text(text: Column) -> Column:
    """Extract words, numbers and unit symbols, dropping punctuation. Null text has no tokens."""
    normalized_text = F.replace(F.coalesce(text, F.lit("")), F.lit("ß"), F.lit("ss"))
    return F.regexp_extract_all(normalized_text, F.lit(TOKEN_PATTERN), 0)


def lowercase_tokens(tokens: Column) -> Column:
    """Convert each token to lowercase."""
    return F.transform(tokens, lambda token: F.lower(token))


def build_template(tokens: Column, values: Column) -> Column:
    """Map number, unit and name tokens to placeholders, and other tokens to their ``values`` entry.

    A name is a capitalised word that is not in ``SENTENCE_STARTERS``.
    """

    def normalize_token(token: Column, value: Column) -> Column:
        is_capitalized = (token != value) & token.rlike(r"^\p{Lu}\p{Ll}")
        return (
            F.when((value < ":") & (value >= "0") | value.isin(NUMBER_WORDS), NUMBER)
            .when(value.isin(UNITS), UNIT)
            .when(is_capitalized & ~value.isin(SENTENCE_STARTERS), NAME)
            .otherwise(value)
        )

    return F.zip_with(tokens, values, normalize_token)


def is_placeholder(token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return token.startswith("<")
