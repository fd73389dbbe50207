import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from gridlens.llm.configurations import configurations
from gridlens.llm.sequence_packing import filled_sequences, pack_into_fewest
from gridlens.llm.tools import tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_configurations_hold_every_piece_in_few_sequences():
    random = np.random.default_rng(1)
    cases = {
        "mixed": random.integers(1, 257, 5_000), "long": random.integers(60, 190, 5_000), "pairs": [128] * 999,
        "full": [256] * 40, "one": [5], "none": [], "short": [1] * 3_000,
    }  # each with the sequences allowed beyond the volume
    allowed = {"mixed": 1.02, "long": 1.03}
    for name, lengths in cases.items():
        found = configurations(np.bincount(np.array(lengths, int), minlength=257), 256)
        held = Counter()
        for together, copies in found:
            assert sum(together) <= 256 and copies > 0
            for length in together:
                held[length] += copies
        assert held == Counter(np.array(lengths, int).tolist())
        assert sum(copies for _, copies in found) <= np.ceil(sum(lengths) / 256 * allowed.get(name, 1)), name


def test_many_pieces_take_no_more_configurations():
    few = np.bincount(np.random.default_rng(3).integers(1, 257, 5_000), minlength=257)
    found = configurations(few * 1_000_000, 256)
    assert len(found) < 6_000 and sum(k for _, k in found) <= 1.02 * 1_000_000 * (few * np.arange(257)).sum() / 256


def test_pieces_are_the_documents_tokens(spark):
    texts = [*ODD_TEXTS, "<|endoftext|> it's\r\n\t HE'LL 12345", " " * 1_000_000 + "x", *(prose(i, 9 * i) for i in range(40))]
    path = tokenizer_file("byte_bpe_50k.json")
    table = documents(spark, texts).unionByName(documents(spark, [prose(1), None], [None, None])).repartition(3)
    packed = pack_into_fewest(table, path, capacity=512)
    pieces = packed.collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    wanted = []
    for i, text in [*enumerate(texts), (None, prose(1)), (None, None)]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 512 or 512, len(ids) + 1, 512)]
        for n, (start, end) in enumerate(zip(cuts, cuts[1:])):
            wanted.append((str(i), n, start, end - start, len(ids), zlib.crc32(ids[start:end].tobytes()), ids[start:end].tolist()))
    got = [(str(p.doc_id), p.piece, p.start, p.length, p.doc_tokens, p.ids_crc32, p.ids) for p in pieces]
    assert sorted(got) == sorted(wanted)

    sequences = {r.sequence_id: r.ids for r in filled_sequences(packed).collect()}
    filled = Counter()
    for p in pieces:
        assert sequences[p.sequence_id][p.offset : p.offset + p.length] == p.ids
        filled[p.sequence_id] += p.length
    assert all(len(ids) == filled[i] <= 512 for i, ids in sequences.items())
    assert len(sequences) <= 1.05 * sum(filled.values()) / 512 + 1


def test_empty_table(spark):
    assert pack_into_fewest(documents(spark, ["x"]).limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0
