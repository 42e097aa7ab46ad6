"""Token ids of the fast encoder against the vocabulary's own library, over all of Unicode."""

from retailvault.llm.tokens import library, text_ids, tokenizer_path


def test_every_character_is_read_alike():
    path = tokenizer_path("byte_bpe_50k.json")
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    # Each character next to a letter, a digit, spaces, an apostrophe and itself.
    texts = ["".join(f"a{chr(c)}b {chr(c)}{chr(c)} 1{chr(c)}  {chr(c)}'s" for c in points[at:at + 50]) for at in range(0, len(points), 50)]
    texts += ["a<|endoftext|> b", "<|endoftext|>", "<|im_start|> x", " \r\n\r\n  a\x00", ""]
    for at in range(0, len(texts), 2000):
        part = texts[at:at + 2000]
        assert [e.ids for e in library(path).encode_batch(part, add_special_tokens=False)] == [text_ids(path, t) for t in part]
