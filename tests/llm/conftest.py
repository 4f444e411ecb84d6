"""Fixtures for synthetic text and document DataFrames."""

import random

import pytest

from pagestrata.llm.queries import resolve_vocabulary_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row bucket shard label score start length ids spans term digest votes target count words".split()


class RandomTextGenerator(random.Random):
    """Generate random words, deterministically for a given seed."""

    def words(self, count):
        return [
            "".join(self.choices("abcdefgéñß", k=self.randint(2, 8)))
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.text(1) + "x"
        return " ".join(words)


@pytest.fixture
def prose():
    return RandomTextGenerator(7)


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds documents from (id, text) pairs, adding columns with conflicting names."""

    def make_documents(rows):
        df = spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(3)
        return df.selectExpr(
            "*",
            *(f"'mine' AS {name}" for name in CONFLICTING_COLUMN_NAMES),
            "1 AS `odd name.`",
        )

    return make_documents


@pytest.fixture(scope="session")
def vocabulary():
    return resolve_vocabulary_path()
