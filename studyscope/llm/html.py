"""Text of web pages as a reader sees it: all visible text, laid out in blocks, lists and tables.

The markup is read tag by tag into a stack of open elements. Missing end tags are implied as browsers do (a new
paragraph ends the last one, a new cell the last cell). Each element is laid out when it closes, so deep nesting
needs no recursion: blocks stand on lines of their own, with blank lines around paragraphs, headings, lists and
tables; list items get a dash or a number and are indented; table cells are padded to aligned columns;
preformatted text keeps its white space. What browsers don't show is left out: scripts, styles, the page's head,
comments, and elements hidden by attribute or inline style.

Results for odd input: a null page gives null and an empty one an empty string; stray and unclosed tags are
tolerated, and a "<" that starts no tag is text; repeated rows are rendered alike; other columns pass through.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The name of a tag, and what follows it up to its end: quotes only matter at the start of an attribute's value.
NAME = re.compile(r"[a-zA-Z][^\s/>]*+")
ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>""")
MAY_HIDE = re.compile("hidden|none|collapse", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s"'>/=][^\s>/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
START = re.compile(r"""(?:^|\s)start\s*=\s*["']?(-?\d+)""", re.IGNORECASE)
SPACES = re.compile(r"[ \t\n\r\f]+")

#: Elements without content, those whose content isn't markup (only that of a text area is shown), and others that aren't shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style template noscript iframe textarea title".split())
UNSEEN = frozenset("head datalist object audio video canvas annotation annotation-xml".split())
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW}

#: Elements of drawings that other names stand for here, as they mean something else, or nothing, outside of drawings.
DRAWN = {tag: f"svg {tag}" for tag in "text desc metadata defs symbol".split()}
UNSEEN |= {DRAWN[tag] for tag in DRAWN if tag != "text"}

#: Columns of tables are aligned up to this width; longer cells just push the next ones on.
MAX_WIDTH = 100

#: Line breaks around block elements: 2 leaves a blank line.
BREAKS = dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split(), 2) | dict.fromkeys(
    "html body div section article main header footer nav aside address form fieldset li dt dd tr td th thead tbody tfoot "
    "caption figcaption details summary hr option".split(), 1
) | {DRAWN["text"]: 1}

#: For each start tag, the open elements that it ends, and those beyond which it doesn't look.
LISTS, TABLES = frozenset(("ul", "ol")), frozenset(("table",))
PARAGRAPH_ENDS = frozenset(tag for tag in BREAKS if tag not in
                           ("li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "option", "html", "body"))
IMPLIED = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th", "caption"}, TABLES), "th": ({"td", "th", "caption"}, TABLES),
    "tr": ({"tr", "caption"}, TABLES),
} | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, TABLES)) | dict.fromkeys(
    PARAGRAPH_ENDS, ({"p"}, {"td", "th", "li", "dd", "table", "button", "object"})
) | {"body": ({"head"}, set())}


def is_hidden(attributes: str) -> bool:
    """Whether an element's own attributes or inline style hide it."""
    if not MAY_HIDE.search(attributes):
        return False
    found = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(values))
    style = {}
    for declaration in unescape(found.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.partition("!")[0].strip()
    display = style.get("display") or ("none" if "hidden" in found else "")
    return display == "none" or style.get("visibility") in ("hidden", "collapse")


class Kept(str):
    """Laid-out text whose white space stays."""


class Element:
    """An open element: its content so far, as text and as numbers of line breaks."""

    __slots__ = ("cells", "content", "hidden", "next_number", "pre", "rows", "tag")

    def __init__(self, tag: str, hidden: bool, pre: bool):
        self.tag, self.hidden, self.pre = tag, hidden, pre
        self.content: list[str | int] = [BREAKS.get(tag, 0)]
        self.rows: list[list[str]] = []
        self.cells: list[str] = []
        self.next_number = 1

    def take(self, content: list[str | int]) -> None:
        """Append a closed element's content, without copying it where it is the first."""
        if len(self.content) == 1 and isinstance(self.content[0], int) and isinstance(content[0], int):
            content[0] = max(content[0], self.content[0])
            self.content = content
        else:
            self.content += content


def flow(content: list[str | int]) -> str:
    """Content as lines: white space collapsed, and the largest of neighbouring numbers of line breaks."""
    out, breaks, space = [], 0, False
    for part in content:
        if isinstance(part, int):
            breaks, space = max(breaks, part), space and not part
            continue
        if isinstance(part, Kept):
            text, after = part, False
        else:
            text = SPACES.sub(" ", part)
            space |= text.startswith(" ")
            after = text.endswith(" ") and text != " "
            text = text.strip(" ")
        if not text:
            continue
        if out and breaks:
            out.append("\n" * breaks)
        elif out and space and not out[-1].endswith("\n"):
            out.append(" ")
        out.append(text)
        breaks, space = 0, after
    return "".join(out)


def table_lines(rows: list[list[str]]) -> str:
    """Rows with their cells padded to aligned columns, two spaces apart."""
    widths = [min(MAX_WIDTH, max(len(line) for cell in column for line in cell.split("\n"))) for column in zip_longest(*rows, fillvalue="")]
    lines = []
    for row in rows:
        for parts in zip_longest(*(cell.split("\n") for cell in row), fillvalue=""):
            lines.append("  ".join(part.ljust(width) for part, width in zip(parts, widths)).rstrip())
    return "\n".join(lines)


def close(element: Element, parent: Element) -> None:
    """Lay an element out and add it to the one around it."""
    if element.hidden:
        return
    tag, breaks = element.tag, BREAKS.get(element.tag, 0)
    if tag in ("td", "th"):
        parent.cells.append(flow(element.content))
        return
    if tag == "tr":
        parent.rows.append(element.cells)
    else:
        parent.cells += element.cells
    if tag == "table":
        element.content += [1, Kept(table_lines(element.rows))] if any(map(any, element.rows)) else []
    else:
        parent.rows += element.rows
    if tag == "li":
        marker = "- "
        if parent.tag == "ol":
            marker, parent.next_number = f"{parent.next_number}. ", parent.next_number + 1
        text = flow(element.content)
        element.content = [1, Kept(marker + text.replace("\n", "\n" + " " * len(marker)))] if text else [1]
    if tag in ("ul", "ol") and parent.tag == "li":
        breaks = element.content[0] = 1
    element.content.append(breaks)
    parent.take(element.content)


def next_tag(page: str, at: int) -> tuple[int, int, str, str, str] | None:
    """The next tag from ``at`` on: its start and end, a slash for an end tag, its name and its attributes.

    Comments are tags without a name. A "<" that begins no tag is text, and so is the rest of the page after a tag that
    never ends, so no character is looked at again and again.
    """
    while (at := page.find("<", at)) >= 0:
        if page.startswith(("<!", "<?"), at):
            end = page.find("-->", at + 4) + 3 if page.startswith("<!--", at) else page.find(">", at) + 1
            return at, end if end > at else len(page), "", "", ""
        closing = "/" if page.startswith("/", at + 1) else ""
        if name := NAME.match(page, at + 1 + len(closing)):
            attributes = ATTRIBUTES.match(page, name.end())
            return (at, attributes.end(), closing, name[0], attributes[1]) if attributes else None
        at += 1
    return None


def render(page: str) -> str:
    """The visible text of a page."""
    stack, at = [Element("", False, False)], 0
    n_open = Counter()

    def end(tag: str) -> None:
        while True:
            element = stack.pop()
            n_open[element.tag] -= 1
            close(element, stack[-1])
            if element.tag == tag:
                return

    def text(found: str) -> None:
        top = stack[-1]
        if found and not top.hidden:
            found = unescape(found) if "&" in found else found
            top.content.append(Kept(found) if top.pre else found)

    while found := next_tag(page, at):
        start, after, closing, name, attributes = found
        text(page[at:start])
        at, tag = after, name.lower()
        if not tag:
            continue
        in_drawing = n_open["svg"] > 0
        if in_drawing:
            tag = DRAWN.get(tag, tag)
        if closing:
            if n_open[tag]:
                end(tag)
            continue
        if tag in IMPLIED:
            ends, limits = IMPLIED[tag]
            for element in reversed(stack if any(n_open[t] for t in ends) else ()):
                if element.tag in ends:
                    end(element.tag)
                    break
                if element.tag in limits:
                    break
        if tag in RAW:
            if not (in_drawing and attributes.endswith("/")):  # what looks like a tag in there is none
                over = RAW_END[tag].search(page, at)
                if tag == "textarea" and not (stack[-1].hidden or is_hidden(attributes)):
                    stack[-1].content.append(Kept(unescape(page[at : over.start() if over else len(page)]).removeprefix("\n")))
                at = page.find(">", over.end()) + 1 if over else 0
                at = at or len(page)
        elif tag == "br":
            stack[-1].content.append(Kept("\n") if stack[-1].pre else 1)
        elif tag in VOID:
            stack[-1].content += [1] if tag == "hr" else []
        else:
            top = stack[-1]
            hidden = top.hidden or tag in UNSEEN or is_hidden(attributes)
            element = Element(tag, hidden, top.pre or tag == "pre")
            if tag == "ol" and (start := START.search(attributes)):
                element.next_number = int(start[1])
            stack.append(element)
            n_open[tag] += 1
            if attributes.endswith("/") and (in_drawing or n_open["math"] or tag == "svg"):
                end(tag)  # only drawings and formulas have elements that end at once
    text(page[at:])
    while len(stack) > 1:
        end(stack[-1].tag)
    root = stack[0]
    loose = [*root.rows, root.cells]  # cells without a table around them
    return flow([*root.content, 1, Kept(table_lines(loose).strip("\n"))]).strip("\n")


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The input rows with the page's markup replaced by its visible text."""
    def rendered(batches):
        for batch in batches:
            at = batch.schema.get_field_index(html_col)
            texts = pa.array([None if page is None else render(page) for page in batch.column(at).to_pylist()], pa.string())
            columns = [texts if i == at else column for i, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return pages.withColumn(html_col, F.col(html_col).cast("string")).mapInArrow(rendered, pages.schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "html")
    return extract_text(pages).withColumnRenamed("html", "text")
