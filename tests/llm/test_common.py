import weakref

from wardflow.llm.common import kept_by_worker


def test_a_worker_keeps_only_the_last_value():
    first = kept_by_worker(dict)
    first["word"] = 1
    assert kept_by_worker(dict) is first
    assert kept_by_worker(list) == []
    assert kept_by_worker(dict) == {}


def test_the_last_value_is_gone_before_the_next_is_made():
    class Cache(dict):
        """A dict that can be watched."""

    watched = weakref.ref(kept_by_worker(Cache))
    assert watched() is not None
    assert kept_by_worker(lambda: watched() is None)
