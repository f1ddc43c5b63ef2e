import os

import pytest

from contrail.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="contrail-corpus-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def piece_model():
    """The byte-pair piece vocabulary in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
