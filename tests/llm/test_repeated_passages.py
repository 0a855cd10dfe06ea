"""Repeated passages are found whatever surrounds them (texts made up for the tests)."""

from docfold.llm import passages
from docfold.llm.ragged import SLICE_BYTES

#: 400 bytes, of which the two 64-byte runs with the smallest hashes differ only in the hashes' last bits.
CLOSE_RUNS = (
    "pyqgmfeexmivzsqgtnxjkdgwsrewjxqzkcejrbjdiakctywktwuigntahgjwiigkjntxbqdvnztbsxuhrgmcygbsdfafiwemmvhc"
    "gqmrxmlmhppnzjhtstmwqxaeotioaxjyhfhhuwvrotrkmsyyxktvmwdpxolbpamvtasusqdsvhtzebmwcfhzwemafpfbpdxshyvd"
    "mffkbqfkgygakujajavdxarrrswonffrqekwgywnpkcptfrfjcyzlmdhzgbuiaczeljyrmrgufyumnqtqvbgrrkfstjosfwgrpdc"
    "afslssfklvymnchcjyakcbhktsjmgsasnmsodsbzypydeubturnzjsrnhuwmkjhgbwdogsqwjipyvpfmejdkiueqrlrjxylkpfkl"
)


def test_passages_of_short_and_long_texts_meet(spark):
    long = "".join(f"{k:08d}" for k in range(SLICE_BYTES // 8))
    rows = [(1, CLOSE_RUNS), (2, CLOSE_RUNS + long)]
    found = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept).decode()) for r in found} == {1: (400, ""), 2: (400, long)}
