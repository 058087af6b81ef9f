from aneroid.llm.licences import scan_licences
from aneroid.llm.tasks import prefer_small_batches
from tests.llm.corpus import documents

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_operators_do_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert scan_licences(documents(session, [(1, "some words")])).count() == 1
    assert session.conf.getAll == original_conf


def test_explicit_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "1000")
    prefer_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "1000"
