import io
import random
from sys import getsizeof
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridecast.llm import token_counts, word_ids
from ridecast.llm.packing import OpenSequences, pack_documents
from ridecast.llm.token_counts import count_tokens, prefix_token_counts
from ridecast.llm.token_files import Segment, read_token_files, write_segment, write_token_files


@pytest.fixture(scope="module")
def words(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoded(odd_documents, words):
    """Ids of each row's whole text straight from the tokenizer, in id order."""
    tokenizer = Tokenizer.from_file(words)
    rows = sorted(odd_documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


def test_any_token_of_a_segment_can_be_read_alone():
    ids = np.random.default_rng(3).choice([0, 7, 255, 256, 49_000, 70_000, 2**32 - 1], 5_000).astype(np.uint32)
    source = io.BytesIO(write_segment(ids))

    def fetch(offset, length):
        source.seek(offset)
        return source.read(length)

    segment = Segment(fetch)
    assert (segment.read(0, len(ids)) == ids).all()
    for start in range(0, len(ids), 97):
        assert segment.read(start, start + 1)[0] == ids[start]
        assert (segment.read(start, min(len(ids), start + 600)) == ids[start : start + 600]).all()


def test_token_files_round_trip(odd_documents, no_documents, encoded, words):
    rows = read_token_files(write_token_files(odd_documents, words, 1)).orderBy("start").collect()
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == [(d, [*ids, 1]) for d, ids in encoded]
    assert [r.start for r in rows] == [0, *accumulate(len(ids) + 1 for _, ids in encoded)][:-1]
    assert read_token_files(write_token_files(no_documents, words, 1)).isEmpty()


def test_pieces_hold_every_token_once_and_fill_sequences(odd_documents, no_documents, encoded, words):
    pieces = pack_documents(odd_documents, words, 2, length=512).collect()
    expected = sorted((d or -1, t) for d, ids in encoded for t in [*ids, 2])
    assert sorted((p.doc_id or -1, t) for p in pieces for t in np.frombuffer(p.ids, "<u4").tolist()) == expected
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= 512 and sum(end < 506 for end in ends.values()) <= 3  # one per partition
    assert pack_documents(no_documents, words, 2).isEmpty()


def test_open_sequences_stay_bounded():
    packer, made = OpenSequences(100, most_open=4), []
    for k in range(500):
        made += packer.add(k, bytes(4 * (1 + k * 37 % 160)))
        assert len(packer.open) <= 4
    made += packer.close()
    sizes = [sum(stop - start for _, _, start, stop in pieces) for pieces in made]
    assert sum(sizes) == sum(1 + k * 37 % 160 for k in range(500)) and sum(size < 99 for size in sizes) <= 1


def test_counts_equal_the_encoder_at_every_prefix(odd_documents, no_documents, tokenizer_dir):
    model_file = f"{tokenizer_dir}/piece_bpe_32k.model"
    model = SentencePieceProcessor(model_file=model_file)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    for row in count_tokens(odd_documents, model_file, budget=9).collect():
        text = texts[row.doc_id]
        assert (row.n_tokens, row.n_bytes) == (len(model.encode(text)), len(text.encode()))
        fitting = [k for k in range(min(len(text), 200) + 1) if len(model.encode(text[:k])) <= 9]
        assert row.chars_in_budget == fitting[-1]
    for row in prefix_token_counts(odd_documents.where("doc_id <> 3"), model_file).collect():
        text = texts[row.doc_id]
        assert row.prefix_tokens == [len(model.encode(text[:k])) for k in range(len(text) + 1)]
    assert count_tokens(no_documents, model_file).isEmpty()


def test_word_tables_stay_under_their_bound(words, tokenizer_dir, monkeypatch):
    """Texts without spaces are one long word each; short new words go on filling the tables."""
    rng = random.Random(5)
    texts = ["".join(map(chr, rng.choices(range(0x4E00, 0x9000), k=1_500))) for _ in range(60)]
    texts += [" ".join("".join(rng.choices("abcdeé", k=rng.randint(3, 9))) for _ in range(200)) for _ in range(60)]
    bound = 200_000
    for module in (word_ids, token_counts):
        monkeypatch.setattr(module, "TABLE_BYTES", bound)
    ids, tokenizer = word_ids.WordIds(words), Tokenizer.from_file(words)
    counts, pieces = token_counts.PrefixCounts(f"{tokenizer_dir}/piece_bpe_32k.model"), SentencePieceProcessor(f"{tokenizer_dir}/piece_bpe_32k.model")

    def size(table):
        return sum(getsizeof(word) + getsizeof(value) for word, value in table.items())

    for text in texts:
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert counts.total(text) == len(pieces.encode(text)) == counts.all_prefixes(text)[-1]
        assert max(map(size, (ids, ids.before, counts, counts.totals))) <= bound
    assert ids.before
