"""Split JSON text without re-serialising it, so that every token is preserved verbatim."""

import json
import re
from collections.abc import Iterator

_WHITESPACE = re.compile(r"[ \t\n\r]*")


def members(text: str) -> dict[str, str]:
    """Map each key of a valid JSON object to the raw text of its value. Duplicate keys keep the last value."""
    tokens = _iter_tokens(text)
    return {decode_token(key): value for key, value in zip(tokens, tokens)}


def split_array(text: str | None) -> list[str] | None:
    """Return the raw text of each array element, or None if the input is not an array. Assumes valid JSON."""
    return list(_iter_tokens(text)) if text and text[0] == "[" else None


def split_array_field(text: str, field: str) -> list[str] | None:
    """Split one field of a valid JSON object as `split_array` would, in a single pass."""
    scan, elements = _create_scanner(), None
    pos = _skip_whitespace(text, _skip_whitespace(text, 0) + 1)
    while text[pos] != "}":
        key, pos = scan(text, pos)
        pos = _skip_whitespace(text, _skip_whitespace(text, pos) + 1)
        if key == field and text[pos] == "[":
            spans = list(_spans(text, pos))
            elements = [text[start:end] for start, end in spans]
            pos = _skip_whitespace(text, spans[-1][1] if spans else pos + 1) + 1
        else:
            elements = None if key == field else elements
            pos = scan(text, pos)[1]
        pos = _skip_separator(text, pos)
    return elements


def extract_single_value(text: str) -> str | None:
    """Return the text stripped of surrounding whitespace if it is exactly one JSON value, otherwise None."""
    start = _skip_whitespace(text, 0)
    try:
        end = _create_scanner()(text, start)[1]
    except (ValueError, StopIteration, RecursionError):
        return None
    return text[start:end] if _skip_whitespace(text, end) == len(text) else None


def decode_token(token: str) -> str:
    """Decode a JSON string token, replacing unpaired surrogates with `?`. Return other tokens unchanged."""
    return (
        json.loads(token).encode(errors="replace").decode()
        if token[0] == '"'
        else token
    )


def _create_scanner():
    # Skip number conversion to allow any length. int() rejects NaN and Infinity, which Python accepts by default.
    return json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=int
    ).scan_once


def _iter_tokens(container: str) -> Iterator[str]:
    return (container[start:end] for start, end in _spans(container, 0))


def _spans(text: str, start: int) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each top-level key and value in the array or object that opens at `start`."""
    scan = _create_scanner()
    pos = _skip_whitespace(text, start + 1)
    while text[pos] not in "]}":
        end = scan(text, pos)[1]
        yield pos, end
        pos = _skip_separator(text, end)


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE.match(text, pos).end()


def _skip_separator(text: str, pos: int) -> int:
    pos = _skip_whitespace(text, pos)
    return _skip_whitespace(text, pos + 1) if text[pos] in ",:" else pos
