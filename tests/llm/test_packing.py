"""Packed sequences hold every token id once, as the tokenizer gives it."""

import zlib

import numpy as np

from batchvision.llm import packing


def test_round_trip(table, prose, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = [None, "", "<|endoftext|>a b.", "x<|ENDOFTEXT|>.", "İ. ß, Σ. ΑΣ", "don't! é. x́y a_b. 12.5 ½", "A B.\x1c\tC",
             prose(1, 9000), *[prose(i % 7, 80) for i in range(60)]]
    pieces = packing.pack(table(texts), path, sequence_tokens=256).collect()
    library = Tokenizer.from_file(path)
    documents, sequences = {}, {}
    for p in pieces:
        assert zlib.crc32(np.array(p["ids"], "<u4").tobytes()) == p["ids_crc32"] and len(p["ids"]) == p["length"]
        documents.setdefault(p["doc_id"], []).append((p["start"], p["ids"], p["doc_tokens"]))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for i, text in enumerate(texts):
        ids = [x for _, part, _ in sorted(documents[i]) for x in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {n for *_, n in documents[i]} == {len(ids)}
    for number, parts in sequences.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or number == max(sequences)
    assert packing.pack(table([]), path).count() == 0


def test_curve_visits_each_cell_and_moves_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, 2)
    assert sorted(keys) == list(range(64))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
