"""Archives, wavelet matrices, page blocks and segmentations: round trips, counts and accuracy."""

import base64
import hashlib
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import page_blocks, warc_bundles
from kestrel.llm.labelled_pages import labelled_pages
from kestrel.llm.wavelet_shards import WaveletMatrix


def test_wavelet_matrix_answers():
    tokens = np.random.default_rng(3).integers(0, 40, 3000).astype(np.uint16)
    matrix = WaveletMatrix.build(tokens)
    assert (matrix.tokens() == tokens).all()
    assert [matrix.access(i) for i in range(0, 3000, 37)] == tokens[::37].tolist()
    for token in (0, 7, 39, 63, 5000):
        places = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 1234) == (places < 1234).sum()
        assert [matrix.find(token, n) for n in range(0, len(places), 9)] == places[::9].tolist()


def test_archives_keep_every_payload(spark, scratch):
    rows = [(5, "http://a/ b\r\nX: 1", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://c", None), (4, "http://d", ""),
            (7, "http://e", "é" * 3_000_000), (8, "http://f", "<p>same</p>"), (None, "http://g", "<p>other</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc_bundles.write_bundles(pages, f"file:{scratch}").cache()
    read = {row.page_id: row for row in warc_bundles.read_bundles(index, f"file:{scratch}").collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert read[page_id].payload_bytes == len(payload)
        assert read[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: row.refers_to for i, row in read.items()} == {5: 2, 2: None, 3: None, 4: 3, 7: None, 8: 2, None: None}
    place = index.where("page_id = 7").first()
    assert warc_bundles.read_payload(f"file:{scratch}", place.bundle, place.frame, place.offset) == rows[4][2].encode()


@pytest.mark.parametrize("damaged", [b"Gone text", b"Some"])
def test_damaged_payload_is_an_error(spark, scratch, damaged):
    # The payload is damaged on purpose: other bytes of the same length, then one cut short.
    record = warc_bundles.warc_record(1, "u", b"Some text", None, "2024-01-01T00:00:00Z")
    size = int(record.split(b"msgtype=response\r\nContent-Length: ")[1].split(b"\r\n")[0])
    record = record.replace(b"Some text", damaged).replace(b"response\r\nContent-Length: %d" % size,
                                                           b"response\r\nContent-Length: %d" % (size - 9 + len(damaged)))
    with open(f"{scratch}/one.warc.zst", "wb") as out:
        writer = warc_bundles.BundleWriter(out)
        writer.add(record)
        writer.close()
    index = spark.createDataFrame([(1, "one.warc.zst", 0, 0)], "page_id long, bundle string, frame int, offset long")
    with pytest.raises(Exception, match="damaged payload in <urn:page:1>"):
        warc_bundles.read_bundles(index, f"file:{scratch}").collect()


def test_archive_of_no_pages(spark):
    assert warc_bundles.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_blocks_on_held_out_pages():
    field, right, total = page_blocks.default_field(), 0, 0
    for page, labels in labelled_pages(150, seed=99):
        found = field.decode([own for _, own in page_blocks.leaf_blocks(page)])
        right += sum(a == b for a, b in zip(found, labels))
        total += len(labels)
    assert right >= 0.96 * total


def test_main_text_of_odd_pages(spark):
    page = ("<title>x</title><nav><a href='/'>Home</a></nav><article><h1>River &amp; stone</h1><p>First  line\nof the <b>text</b>.<br>"
            "<p>Second line of it, a little longer than the first.<script>var t='</p>'</script></article><footer>&copy; site</footer>")
    rows = [(1, None, page), (2, "u", None), (3, "u", ""), (4, "u", "<<p <!-- never closed"), (5, "u", "<script>only()")]
    texts = {r.page_id: r.text for r in page_blocks.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[1] == "River & stone\nFirst line of the text.\nSecond line of it, a little longer than the first."
    assert texts[2] == texts[3] == texts[5] == ""


def test_word_count_covers_the_whole_block():
    (_, described), = page_blocks.leaf_blocks(f"<p>{' '.join(['neighbourhood-watch'] * 40)}</p>")
    assert "words 4" in described


def test_head_without_end_tag():
    def texts(page):
        return [text for text, _ in page_blocks.leaf_blocks(page)]

    head = "<html><head><meta charset=utf-8><title>T</title><style>s</style><template><p>later</p></template>"
    for page in ("<body><article><p>Text</p></article></body></html>", "<article><p>Text</p></article>", "<b>Text</b>", "Text",
                 "</head><body><p>Text</p></body></html>", "<link href=x><body><p>Text</p><template>later</template>"):
        assert texts(head + page) == ["Text"]
    text = "The river runs past the old stone bridge and on to the village."
    page = f"<html><head><title>T</title><body><article><h1>River</h1><p>{text}</p></article></body></html>"
    assert page_blocks.main_text(page, page_blocks.default_field()) == f"River\n{text}"


def test_archives_are_read_back_by_several_tasks(spark, scratch):
    pages = spark.createDataFrame([(i, f"u{i}", f"<p>{i}</p>" * 2000) for i in range(300)], "page_id long, url string, html string")
    index = warc_bundles.write_bundles(pages, f"file://{scratch}")
    rows = warc_bundles.read_bundles(index, f"file://{scratch}").withColumn("_task", F.spark_partition_id())
    assert rows.select("_task").distinct().count() > 1 and rows.select("page_id").distinct().count() == 300
