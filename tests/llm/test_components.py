"""Connected components over long chains of links."""

from __future__ import annotations

import random

from campuslens.llm import components


def test_a_long_chain_takes_few_passes_of_measured_size(spark, monkeypatch, capsys):
    nodes = random.Random(3).sample(range(10 ** 9), 400)
    passes, write = [], components.written

    def counted(df, job):
        passes.append(job)
        return write(df, job)

    monkeypatch.setattr(components, "written", counted)
    links = spark.createDataFrame([*zip(nodes, nodes[1:], strict=False), (-5, -5), (-1, -2), (None, 7)],
                                  "a long, b long")
    found = components.connected_components(links)
    assert {tuple(row) for row in found.collect()} == {
        *((node, min(nodes)) for node in nodes), (-1, -2), (-2, -2)}
    assert len(passes) <= 15
    found.explain("cost")
    assert "sizeInBytes" in (plan := capsys.readouterr().out)
    assert "E+" not in plan  # a size that was multiplied by every join before it
