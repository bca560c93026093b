import re

from pyspark.sql.functions import length

from lakeproducts.llm.frames import document_key, join_document_results
from lakeproducts.storage.scratch import materialize
from tests.comparing import get_physical_plan


def test_join_shuffles_text_column_only_when_selected(documents):
    docs = materialize(documents(["one", "three", None], [1, 1, None])).rows
    results_df = materialize(
        docs.select(document_key(), length("text").alias("size"))
    ).rows
    joined_df = join_document_results(
        docs, results_df.hint("merge"), lambda result: {"size": result["size"]}
    )

    def get_shuffle_inputs(df):
        return "".join(re.findall(r"\) Exchange\nInput.*", get_physical_plan(df)))

    assert set(joined_df.collect()) == {
        (1, "one", 3),
        (1, "three", 5),
        (None, None, None),
    }
    assert "text#" in get_shuffle_inputs(joined_df)
    assert "text#" not in get_shuffle_inputs(joined_df.drop("text"))
