"""Forward pass of the stored MLPs in DuckDB SQL, with one join and one inner product per layer."""

from __future__ import annotations


def dense_logits_sql(model_name: str, inputs: str) -> str:
    """Build SQL that applies all three layers. Input and output are both ``(id, label, signal)``."""
    for layer_no in (1, 2, 3):
        output = "list_inner_product(signal, weights) + bias"
        inputs = f"""(
            SELECT id, label,
                   list({output if layer_no == 3 else f"greatest({output}, 0)"} ORDER BY unit)
                       AS signal
            FROM {inputs}
            JOIN (SELECT place % outputs AS unit, list(weight ORDER BY place) AS weights,
                         max(bias) AS bias
                  FROM (SELECT shape[2] AS outputs, unnest(range(len(kernel))) AS place,
                               unnest(kernel)::DOUBLE AS weight, unnest(bias)::DOUBLE AS bias
                        FROM network_weights
                        WHERE model_name = '{model_name}' AND layer_no = {layer_no})
                  GROUP BY unit) ON len(signal) = len(weights)
            GROUP BY id, label)"""
    return inputs
