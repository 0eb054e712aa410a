"""Column expressions for extracting the host and visible text of a web page."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# HTML elements whose content is not rendered as text, and elements that start a new line.
HIDDEN_ELEMENTS = "script style template noscript".split()
BLOCK_ELEMENTS = """address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th title tr ul""".split()

# Common character entities. The ampersand comes last to avoid double decoding.
ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}

_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|("
    + "|".join(HIDDEN_ELEMENTS)
    + r")\b.*?(?:</\1\s*>|\z))"
)
_BLOCK_TAG_PATTERN = r"(?i)</?(?:" + "|".join(BLOCK_ELEMENTS) + r")(?:[\s/][^<>]*+)?>"
_OTHER_TAG_PATTERN = r"<[a-zA-Z/!?][^<>]*+>"
_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or port, or null if it has no host."""
    return nullif(
        regexp_replace(lower(regexp_extract(url, _HOST_PATTERN, 1)), r"^www\.|\.$", ""),
        lit(""),
    )


def extract_visible_text(html: Column) -> Column:
    """Extract the visible text as one trimmed, non-empty line per block. Null input returns null.

    An unclosed script or comment hides the rest of the page, as it does in a browser.
    """
    text = regexp_replace(
        regexp_replace(
            regexp_replace(html, _HIDDEN_CONTENT_PATTERN, ""), _BLOCK_TAG_PATTERN, "\n"
        ),
        _OTHER_TAG_PATTERN,
        "",
    )
    lines = transform(
        split(text, "\n"), lambda line: trim_whitespace(_decode_entities(line))
    )
    return array_join(array_remove(lines, ""), "\n")


def trim_whitespace(line: Column) -> Column:
    """Strip leading and trailing whitespace from a line."""
    return btrim(line, lit(" \t\r\x0b\x0c"))


def _decode_entities(line: Column) -> Column:
    decoded = line
    for entity, character in ENTITIES.items():
        decoded = replace(decoded, lit(entity), lit(character))
    return when(line.contains("&"), decoded).otherwise(line)
