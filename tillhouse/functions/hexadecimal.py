"""Parse large numbers from hexadecimal or decimal strings without losing precision."""

from tillhouse.functions.fields import full_match

WORD_DIGITS = 64

_MAX_DECIMAL_DIGITS = 38
_MAX_HEX_DIGITS = 32
_LIMB_DIGITS = 8


def split_hex_words(content: str) -> str:
    """Split ``0x``-prefixed content into complete 64-digit words. Return any other content as a single word."""
    words = f"regexp_extract_all(substr({content}, 3), '(?s).{{{WORD_DIGITS}}}', 0)"
    return f"if(startswith({content}, '0x'), transform({words}, piece -> '0x' || piece), array({content}))"


def _hex_to_decimal(word: str) -> str:
    # `conv` is limited to 64 bits, so convert the digits in fixed-width limbs and combine them as decimals.
    padded_digits = (
        f"right(repeat('0', {_MAX_HEX_DIGITS}) || substr({word}, 3), {_MAX_HEX_DIGITS})"
    )
    return f"""aggregate(
        regexp_extract_all({padded_digits}, '.{{{_LIMB_DIGITS}}}', 0),
        CAST(0 AS decimal(38,0)),
        (high, limb) -> try_add(
            try_multiply(high, {16**_LIMB_DIGITS}BD), CAST(conv(limb, 16, 10) AS decimal(10,0))))"""


def word_to_decimal(word: str) -> str:
    """Parse a hex or decimal word. Return 0 for null, and null for invalid input or values over 38 digits."""
    return f"""CASE
        WHEN {word} IS NULL THEN CAST(0 AS decimal(38,0))
        WHEN {full_match(word, f"0x0*[0-9a-fA-F]{{1,{_MAX_HEX_DIGITS}}}")} THEN {_hex_to_decimal(word)}
        WHEN {full_match(word, "[0-9]+")} THEN try_cast({word} AS decimal(38,0))
    END"""


def shift_decimal_point(unscaled_value: str, scale: int = 18) -> str:
    """Divide a non-negative integral decimal exactly by ``10 ** scale``.

    Decimal division would lose precision, so the decimal point is inserted into the string instead.
    """
    padded_digits = (
        f"lpad(CAST({unscaled_value} AS string), {_MAX_DECIMAL_DIGITS}, '0')"
    )
    point_position = _MAX_DECIMAL_DIGITS - scale + 1
    return f"CAST(overlay({padded_digits} PLACING '.' FROM {point_position} FOR 0) AS decimal(38,{scale}))"
