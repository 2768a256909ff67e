"""String validation and transformation expressions."""

import re

from tillhouse.functions.fields import full_match, quote

# Range of common Chinese characters, for use inside a regex character class.
HAN = "一-龥"

# Punctuation allowed in comments, in addition to Chinese characters, ASCII letters and digits.
ALLOWED_PUNCTUATION = '[]-_+{}:<>`?!~@#$%^&*()"：“—·、，。；‘【】！￥…（）'


def literal_pattern(value: str) -> str:
    """Escape ``value`` so it matches literally in a regular expression, including inside a character class."""
    return re.sub(
        f"[^A-Za-z0-9{HAN}]", lambda match: f"\\x{{{ord(match[0]):x}}}", value
    )


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    whitespace = r"\p{IsWhite_Space}"
    trim_pattern = quote(rf"^{whitespace}++|(?<!{whitespace}){whitespace}++\z")
    return f"regexp_replace({text}, {trim_pattern}, '')"


def is_empty(text: str) -> str:
    """Check whether the string is null or empty."""
    return f"coalesce({text} = '', true)"


def is_blank(text: str) -> str:
    """Check whether the string is null, is empty, or contains only spaces and control characters."""
    blank_condition = full_match(text, r"[\x00-\x20]*+")
    return f"coalesce({blank_condition}, true)"


def is_allowed(text: str) -> str:
    """Check whether the string is non-empty and contains only characters allowed in comments."""
    pattern = f"[{HAN}A-Za-z0-9{literal_pattern(ALLOWED_PUNCTUATION)}]++"
    return f"coalesce({full_match(text, pattern)}, false)"


def _recase_first(text: str, min_char: str, max_char: str, case_function: str) -> str:
    first_char = f"substr({text}, 1, 1)"
    return f"if({first_char} BETWEEN '{min_char}' AND '{max_char}', {case_function}({first_char}) || substr({text}, 2), {text})"


def upper_first(text: str) -> str:
    """Uppercase the first character if it is an ASCII letter."""
    return _recase_first(text, "a", "z", "upper")


def lower_first(text: str) -> str:
    """Lowercase the first character if it is an ASCII letter."""
    return _recase_first(text, "A", "Z", "lower")


def append_to_json_list(json_list: str, element: str) -> str:
    """Append an element to a JSON array of strings. A null array is treated as empty."""
    return f"to_json(array_append(from_json(coalesce({json_list}, '[]'), 'array<string>'), {element}))"
