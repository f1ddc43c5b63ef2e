import numpy as np
import pytest

from contrail.llm.suffix_arrays import common_prefixes, suffix_array


def prefix(a, b):
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


@pytest.mark.parametrize("text", [b"a", b"banana", b"\x00\x00\xff\x00\x00", b"ab" * 200, b"a" * 300,
                                  bytes(np.random.default_rng(1).integers(97, 99, 700).astype(np.uint8)),
                                  b"The line. " * 9 + b"Another line\xc3\xa9. " * 11 + b"The line. " * 5])
def test_matches_sorting(text):
    sa, rank = suffix_array(np.frombuffer(text, np.uint8))
    want = sorted(range(len(text)), key=lambda i: text[i:])
    assert sa.tolist() == want and rank[sa].tolist() == list(range(len(text)))
    shared = common_prefixes(np.frombuffer(text, np.uint8), sa)
    assert shared.tolist() == [0] + [prefix(text[a:], text[b:]) for a, b in zip(want, want[1:])]
