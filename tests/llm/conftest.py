import io
import pickle

import pytest
from pyspark import cloudpickle


class ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "playtally"
        ), f"A task needs {module}.{name}, which executors may not have."
        return super().find_class(module, name)


@pytest.fixture(scope="module", autouse=True)
def tasks_travel_whole(spark):
    """Check that tasks unpickle without the library, which local workers could import from the working directory."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def checked_map_in_arrow(df, func, schema):
        ExecutorUnpickler(io.BytesIO(cloudpickle.dumps(func))).load()
        return original_map_in_arrow(df, func, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
        yield
