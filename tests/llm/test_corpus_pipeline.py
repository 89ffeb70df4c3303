"""Each stage of the corpus pipeline on small made-up documents: missing and repeated ids, further columns, no rows."""

import pytest
from corpora import frame, prose

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, n_lines string, n_chars long, quality string, row int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    frame(spark, [("q1", PHRASE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    frame(spark, [(i, i % 2) for i in range(100, 160)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


PHRASE = "which of these twelve words belongs to the quiz about old bridges"


def docs(spark, rows):
    return frame(spark, [(doc_id, text, "many", len(text or ""), "mine", 7) for doc_id, text in rows], COLUMNS)


def result(df):
    assert df.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    rows = df.collect()
    assert all((r.n_lines, r.quality, r.row) == ("many", "mine", 7) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_bad_documents_go(spark, folder):
    good = [(i, prose(i, 120).replace("\n", ".\n")) for i in range(101, 160, 2)]
    bad = [(i, "\n".join(["$$$ ### 123 !!!"] * 12)) for i in range(100, 160, 2)]
    rows = [*good, *bad, (None, good[0][1]), (101, good[0][1]), (None, bad[0][1])]
    assert result(pipeline.keep_good(spark, docs(spark, rows), folder)) == sorted([*good, (None, good[0][1]), (101, good[0][1])], key=str)


def test_repeated_lines_go(spark, folder):
    passage = "one line\nand the next\nand a third"
    rows = [(1, f"first\n{passage}\nend"), (2, f"second\n{passage}"), (None, None)]
    left = pipeline.drop_repeated_lines(spark, docs(spark, rows), folder)
    assert result(left) == sorted([rows[0], (2, "second"), (None, None)], key=str)
    assert {r.doc_id: r.n_chars for r in left.collect()}[2] == 6
    plain = pipeline.drop_repeated_lines(spark, frame(spark, rows), folder)
    assert plain.columns == ["doc_id", "text"] and plain.count() == 3


def test_one_of_each_group_of_copies_stays(spark, folder):
    text = prose(3, 200)
    rows = [(None, text), (None, text), (5, text + " more"), (5, text), (5, prose(4, 200)), (6, None), (7, "")]
    left = result(pipeline.drop_near_duplicates(spark, docs(spark, rows), folder))
    assert len(left) == 4 and {(5, prose(4, 200)), (6, None), (7, "")} < set(left)


def test_documents_with_benchmark_phrases_go(spark, folder):
    dirty = f"So {PHRASE.upper()}?"
    rows = [(None, dirty), (1, dirty), (1, "clean"), (None, None)]
    assert result(pipeline.drop_contaminated(spark, docs(spark, rows), folder)) == sorted([(1, "clean"), (None, None)], key=str)


def test_packed_pieces_hold_every_document(spark, folder):
    pieces = pipeline.pack(spark, docs(spark, [(None, "a"), (1, None), (1, "b c")]), folder).collect()
    assert len({(p.doc_id, p.sequence_id, p.offset) for p in pieces}) == len(pieces) >= 3


def test_no_documents(spark, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs(spark, []), folder).count() == 0


def test_documents_read_from_files_keep_their_numbers(spark, folder, tmp_path):
    text = prose(5, 200)
    docs(spark, [(None, text), (None, text), (3, text), (4, "other words")]).write.parquet(f"{tmp_path}/documents.parquet")
    left = result(pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), folder))
    assert len(left) == 2 and (4, "other words") in left
