import pytest

from portlake import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path + "/app-dir"


class _Session:
    def __init__(self, value, master, current=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master, current)


def test_configured_folder_is_used():
    s = _Session("/shared/ck/", "yarn")
    assert session.shared_dir(s) == "/shared/ck"
    assert s.sparkContext.current is not None


def test_unset_folder_in_local_mode_takes_a_fresh_one():
    s = _Session(None, "local[2]")
    first = session.shared_dir(s)
    assert first.endswith("/app-dir")
    assert session.shared_dir(s) == first


def test_unset_folder_on_a_cluster_is_an_error():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session(None, "yarn"))
