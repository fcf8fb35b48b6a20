"""A small scanner that finds the elements with one tag name in an HTML page.

Rules: tag names match ignoring case; an element runs from its start tag's
'<' to the end of its own end tag, nesting same-name elements; an element
left open ends just before the end tag that closes an ancestor, else at the
end of the page; void elements are their start tag; nothing inside comments
or inside script, style, textarea and title is read as a tag.
"""

from __future__ import annotations

import re

import numpy as np

from touchline.functions.html_tags import RAW_TEXT_ELEMENTS, VOID_ELEMENTS

_TOKEN = re.compile(r"<!--|<(/?)([A-Za-z][A-Za-z0-9-]*)|<[!?]")
# the rest of a tag up to its closing '>', skipping quoted attribute values
_TAG_REST = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*>?""")


def element_spans(html: str | None, tag: str, first: bool = False) -> list[tuple[int, int]]:
    """Start and end of every ``tag`` element in document order of start tags.

    With ``first``, only the first one; the rest of the page is not scanned."""
    if html is None:
        return []
    starts: list[int] = []
    ends: dict[int, int] = {}
    stack: list[tuple[str, int]] = []  # open non-void elements: (name, index into starts or -1)
    n = len(html)
    pos = 0
    while not (first and 0 in ends):
        m = _TOKEN.search(html, pos)
        if m is None:
            break
        lt = m.start()
        if m.group(0) == "<!--":
            close = html.find("-->", m.end())
            pos = n if close < 0 else close + 3
            continue
        rest = _TAG_REST.match(html, m.end())
        tag_end = rest.end() if rest else m.end()
        if m.group(2) is None:  # <! or <? declaration
            close = html.find(">", m.end())
            pos = n if close < 0 else close + 1
            continue
        name = m.group(2).lower()
        if m.group(1):  # end tag
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    for open_name, idx in stack[depth + 1:]:
                        if idx >= 0:
                            ends[idx] = lt
                    idx = stack[depth][1]
                    if idx >= 0:
                        ends[idx] = tag_end
                    del stack[depth:]
                    break
            pos = tag_end
            continue
        idx = -1
        if name == tag:
            idx = len(starts)
            starts.append(lt)
        if name in VOID_ELEMENTS:
            if idx >= 0:
                ends[idx] = tag_end
            pos = tag_end
            continue
        stack.append((name, idx))
        pos = tag_end
        if name in RAW_TEXT_ELEMENTS:
            close = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(html, tag_end)
            pos = n if close is None else close.start()
    for _, idx in stack:
        if idx >= 0:
            ends[idx] = n
    return [(s, ends[i]) for i, s in enumerate(starts[:1] if first else starts)]


def find_elements(html: str | None, tag: str, first: bool = False) -> list[str]:
    """Outer HTML of the elements that ``element_spans`` finds."""
    return [html[start:end] for start, end in element_spans(html, tag, first)]


def char_profile(text: str | None) -> str | None:
    """Each distinct character in code-point order followed by its count."""
    if text is None:
        return None
    codes, counts = np.unique(np.frombuffer(text.encode("utf-32-le"), "<u4"), return_counts=True)
    return "".join(f"{chr(code)}{count}" for code, count in zip(codes.tolist(), counts.tolist()))
