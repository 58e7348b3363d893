"""Column expressions for extracting the host and visible text of a web page."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
)

# HTML elements treated as line breaks.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]"
    "|head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
# Common character entities. The ampersand must come last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}
_HIDDEN_CONTENT_PATTERN = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
_LINE_BREAK_PATTERN = rf"<(?is:{_HIDDEN_CONTENT_PATTERN}|/?(?:{_BLOCK_TAGS})\b[^<>]*+>)"
_OTHER_TAG_PATTERN = r"<[!/?A-Za-z][^<>]*+>"
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def host_of(url: Column | str) -> Column:
    """Extract a URL's lowercase host without user info or port, or null if it has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def visible_text(html: Column | str) -> Column:
    """Extract text with one line per block element, stripping tags, scripts, styles and comments.

    Unclosed elements are tolerated. Null input returns null.
    """
    text = regexp_replace(
        regexp_replace(html, _LINE_BREAK_PATTERN, "\n"), _OTHER_TAG_PATTERN, ""
    )
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return array_join(array_remove(split(text, "\n"), ""), "\n")
