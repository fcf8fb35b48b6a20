"""HTML element names accepted by the element extractor.

The standard element list the extractor allows (113 names, in alphabetical
order), the void elements that consist of their start tag only, and the
elements whose content is raw text in which no tags are read.
"""

ELEMENT_NAMES = (
    "a", "abbr", "address", "area", "article", "aside", "audio", "b", "base", "bdi", "bdo", "blockquote",
    "body", "br", "button", "canvas", "caption", "cite", "code", "col", "colgroup", "data", "datalist", "dd",
    "del", "details", "dfn", "dialog", "div", "dl", "dt", "em", "embed", "fieldset", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr", "html", "i", "iframe", "img", "input",
    "ins", "kbd", "keygen", "label", "legend", "li", "link", "main", "map", "mark", "menu", "menuitem", "meta",
    "meter", "nav", "noscript", "object", "ol", "optgroup", "option", "output", "p", "param", "pre", "progress",
    "q", "rb", "rp", "rt", "rtc", "ruby", "s", "samp", "script", "section", "select", "small", "source", "span",
    "strong", "style", "sub", "summary", "sup", "table", "tbody", "td", "template", "textarea", "tfoot", "th",
    "thead", "time", "title", "tr", "track", "u", "ul", "var", "video", "wbr",
)

VOID_ELEMENTS = frozenset(("br", "img", "hr", "input", "meta", "link", "area", "base", "col", "embed", "source",
                           "track", "wbr"))

RAW_TEXT_ELEMENTS = frozenset(("script", "style", "textarea", "title"))


def check_tag(tag: str) -> str:
    """Lower-cased tag name, or ValueError when it is not an allowed element."""
    name = str(tag).strip().lower()
    if name not in ELEMENT_NAMES:
        raise ValueError(f"{tag!r} is not an HTML element name this extractor accepts")
    return name
