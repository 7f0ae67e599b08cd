"""Anchor extraction from XHTML page bodies.

Spark's own XML functions fail the whole query on one ill-formed page, so
this step runs the standard library's expat parser inside an Arrow UDF.  The Python side does only what needs a real parser: the
well-formedness check and collecting ``href`` values inside the content
container.  Decoding and link filtering stay in JVM expressions.

Expat never reads an external DTD and never resolves external entities, so
parsing makes no network or file access.
"""

from __future__ import annotations

import sys
import xml.parsers.expat
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

# Ship this module's code with the UDF, so executors need no copy of the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The ``id`` of the page's content container (compared ignoring case).
CONTENT_CONTAINER_ID = "bodyContent"


def _walk_content(markup: str, container_id: str, element: Callable[[str, dict], None] | None = None,
                  boundary: Callable[[], None] | None = None, text: Callable[[str], None] | None = None) -> bool:
    """Report what lies inside the content container; False if ``markup`` is
    not well-formed XML.

    The container is a ``div`` (any case) whose ``id`` attribute equals
    ``container_id`` ignoring case.  ``element`` gets the name and attributes
    of each element inside it, ``boundary`` is called at each tag, and
    ``text`` gets the character data.
    """
    wanted = container_id.lower()
    depth = 0

    def start(name, attrs):
        nonlocal depth
        if depth == 0:
            found = attrs.get("id")
            if name.lower() == "div" and found is not None and found.lower() == wanted:
                depth = 1
            return
        depth += 1
        if element:
            element(name, attrs)
        if boundary:
            boundary()

    def end(name):
        nonlocal depth
        if depth > 0:
            depth -= 1
            if boundary:
                boundary()

    def characters(data):
        if depth > 0:
            text(data)

    parser = xml.parsers.expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    if text:
        parser.CharacterDataHandler = characters
    try:
        parser.Parse(markup, True)
    except Exception:
        return False
    return True


def content_hrefs(markup: str | None, container_id: str = CONTENT_CONTAINER_ID) -> list[str] | None:
    """Raw ``href`` values of anchors inside the content container.

    Returns ``None`` when ``markup`` is missing or is not well-formed XML.
    An anchor is an element named ``a`` in any case, at any depth inside the
    container.  The attribute names ``id`` and ``href`` are matched exactly.
    Anchors without ``href`` are skipped; values keep document order, repeats
    included.
    """
    hrefs: list[str] = []

    def element(name, attrs):
        if name.lower() == "a" and attrs.get("href") is not None:
            hrefs.append(attrs["href"])

    return hrefs if markup is not None and _walk_content(markup, container_id, element) else None


def content_text(markup: str | None, container_id: str = CONTENT_CONTAINER_ID) -> str | None:
    """Character data inside the content container, with a blank for each tag.

    Returns ``None`` when ``markup`` is missing or is not well-formed XML.
    """
    parts: list[str] = []
    known = markup is not None and _walk_content(markup, container_id, boundary=lambda: parts.append(" "),
                                                 text=parts.append)
    return "".join(parts) if known else None


@arrow_udf(ArrayType(StringType()))
def content_hrefs_udf(markup: pa.Array) -> pa.Array:
    """:func:`content_hrefs` over a batch of page bodies, decoded one at a time."""
    return pa.array([content_hrefs(m.as_py()) for m in markup], pa.list_(pa.string()))


@arrow_udf(StringType())
def content_text_udf(markup: pa.Array) -> pa.Array:
    """:func:`content_text` over a batch of page bodies, decoded one at a time."""
    return pa.array([content_text(m.as_py()) for m in markup], pa.string())


#: The UDFs must run once per page, never duplicated by the optimizer.
content_hrefs_column = content_hrefs_udf.asNondeterministic()
content_text_column = content_text_udf.asNondeterministic()
