"""Spark SQL expression builders shared by the text operators."""

import string

from tripyard.functions.sql import literal

BLANKS = r"\x20\x09-\x0D"

_TOTALS_PER_CHUNK = 256


def split_into_words(text: str, separators: str = BLANKS) -> str:
    """Split ``text`` into non-empty words on the regex character class ``separators``. Null yields an empty array."""
    return (
        f"array_remove(split(coalesce({text}, ''), {literal(f'[{separators}]+')}), '')"
    )


def ascii_lower(text: str) -> str:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def let(body: str, /, **values: str) -> str:
    """Evaluate ``body`` with ``values`` bound as variables. Each binding may reference earlier ones.

    Each value is evaluated once per row. A projected column has no such guarantee: the optimizer may
    inline its expression into a lambda, where it would be evaluated once per array element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def running_totals(array_name: str) -> str:
    """Compute the prefix sums of the array ``array_name``, with a leading zero. The array must not be empty.

    Appending copies the array, so short chunks are summed separately and then concatenated.
    """
    chunk_size = _TOTALS_PER_CHUNK
    chunk_sums = f"""transform(sequence(0, size({array_name}) - 1, {chunk_size}), lead -> aggregate(
        sequence(lead, least(size({array_name}), lead + {chunk_size}) - 1), array(0L),
        (sums, place) -> array_append(sums, element_at(sums, -1) + {array_name}[place])))"""
    return f"""aggregate({chunk_sums}, array(0L),
        (sums, chunk) -> concat(sums, transform(slice(chunk, 2, {chunk_size}), part -> part + element_at(sums, -1))))"""
