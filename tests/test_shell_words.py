"""Command lines in one text are split into shell words without leaving the JVM."""

import random
import shlex

from pyspark.sql import functions as F

from telelake.functions.names import shell_words


def expected(text: str) -> list[str]:
    try:
        return shlex.split(text)
    except ValueError:
        return [text]


def test_texts_are_split_as_a_shell_does(spark):
    rng = random.Random(5)
    texts = ["sh -c 'ls -l'", 'echo "a \\"b\\" \\n c"', "it's", "a\\ b c", "end\\", "''", "x'' \"\"", "a#b # c", "é'ß é'", "'" + "y" * 100_000 + "' z" * 20_000]
    texts += ["".join(rng.choice("ab '\"\\\n\t$") for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", shell_words(F.col("text")).alias("words"))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert {t: words for t, words in found.collect()} == {t: expected(t) for t in texts}
