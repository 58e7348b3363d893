"""Python-side JSON parsing for the two use cases that ``from_json`` cannot handle."""

import json
from collections import defaultdict


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def load_object(text: str | None) -> dict:
    """Parse ``text`` as a JSON object. Return an empty dict for invalid or non-object input."""
    try:
        document = json.loads(text or "", parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return {}
    return document if isinstance(document, dict) else {}


def field_paths(text: str | None) -> list[str]:
    """Return the sorted field paths of a JSON object at every depth, marking arrays with ``[]``."""
    document = load_object(text)
    paths = set(document)
    stack = [(name, [value]) for name, value in document.items()]
    while stack:
        path, values = stack.pop()
        fields, elements = defaultdict(list), []
        for value in values:
            if isinstance(value, dict):
                for name, child in value.items():
                    fields[name].append(child)
            elif isinstance(value, list):
                elements += value
        paths.update(f"{path}.{name}" for name in fields)
        stack += [(f"{path}.{name}", children) for name, children in fields.items()]
        if elements:
            stack.append((f"{path}[]", elements))
    return sorted(paths)
