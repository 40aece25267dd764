"""Words that are tokens get their id at once, and recent words stay known while old ones make room."""

import tiktoken

from steelyard.llm import bpe

# A made-up vocabulary: "abc" is a token, but no merge leads to it.
RANKS = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"de": 257, b" de": 258}


def test_a_word_that_is_a_token_needs_no_merge():
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
    texts = ["abc", "abcd abc", "de de,abc", ""]
    coded = list(bpe.WordEncoder(RANKS).encode(texts))
    assert [ids for ids, _ in coded] == [b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(t)) for t in texts]
    assert [decoded for _, decoded in coded] == [t.encode() for t in texts]


def test_words_met_again_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_CHUNKS", 20)
    encoder, asked = bpe.WordEncoder(RANKS), []
    monkeypatch.setattr(encoder, "contract", lambda words, contract=encoder.contract: asked.extend(words) or contract(words))
    for i in range(30):
        text = f"often w{i} x{i}"
        assert list(encoder.encode([text]))[0][1] == text.encode()
    assert asked.count("often") == 1
    assert len(encoder.known) + len(encoder.older) <= 20
