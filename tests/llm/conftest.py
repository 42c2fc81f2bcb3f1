import os
import tempfile

import pytest

from forecourt.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("forecourt-llm-tests", cores=4, shuffle_partitions=4)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-llm-tests-"))
    yield session


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Rows made up for the tests: null, empty and blank texts, repeated rows, odd spaces, one very long text.
ODD_TEXTS = [None, "", "   ", "\n\t", "one", "one two", "two  spaces", "tail space ", " head", "a b c　 d", "x<|endoftext|> y",
             "same words here again same words here again", "same words here again same words here again",
             "Zebra CAFÉ don't I'll\r\n\r\n  12345 \U0001f600 %%% <b>", "w" * 5000, "long text with many words " * 3000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, text, "en", None if i % 5 == 0 else f"src{i % 3}", -1, "clash") for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "no id", None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, size bigint, sequence_id string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
