import tracemalloc

import pyarrow as pa

from podium.sources import delivered


def test_chunked_decoding_peak_memory_stays_close_to_output_size():
    text = "18,3,アオバ,1600\n" * 500_000
    contents = pa.array([text.encode("cp932")])
    tracemalloc.start()
    try:
        decoded = delivered._decode_in_chunks(contents, "cp932")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert decoded.to_pylist() == [text]
    assert peak_bytes < 1.25 * decoded.nbytes


def test_decodes_multibyte_characters_split_across_chunks(monkeypatch):
    monkeypatch.setattr(delivered, "_BYTES_PER_PIECE", 3)
    valid_bytes = "㈱髙～a髙".encode("cp932")
    # The second and third files are synthetic data, deliberately corrupted for this test.
    contents = pa.array(
        [valid_bytes, valid_bytes[:-1], valid_bytes + b"\x81,", b"", valid_bytes]
    )
    decoded = delivered._decode_in_chunks(contents, "cp932")
    decoded.validate(full=True)
    assert decoded.to_pylist() == ["㈱髙～a髙", None, None, "", "㈱髙～a髙"]
