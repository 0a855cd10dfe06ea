"""Short lines of repeated documents (texts made up for the tests)."""

from docfold.llm import lines
from tests.llm.rows import frame


def test_repeated_documents_leave_nothing_behind(spark):
    first, second = "The first line is long enough.", "Another one that is long enough."
    text = f"Title\n\n{first}\nShort.\n{second}\nEnd"
    rows = [
        (0, text), (1, text), (2, f"Title\n{first}\nNew\n{second}"), (3, f"{first}\nShort.\nA line that stands only here.\nEnd"),
        (4, "Title\nEnd"), (5, f"{first}\n\nNew"),
    ]
    found = lines.without_repeated_lines(frame(spark, [(*r, None, None) for r in rows])).collect()
    left = {r.doc_id: r.text for r in found}
    assert left == {0: text, 1: "", 2: "New", 3: "Short.\nA line that stands only here.\nEnd", 4: "Title\nEnd", 5: ""}
    assert {r.doc_id: r.n_lines_removed for r in found}[1] == 6
