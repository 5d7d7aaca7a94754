"""Graph algorithms on account transfers: connected components, flow ranking and fund tracing.

Each algorithm iteratively joins and aggregates an edge table. Every iteration is checkpointed to
shared storage, so query plans stay small and losing an executor costs at most one iteration. Skew
from high-degree nodes is handled by partial aggregation and by salting their edges.
"""

from txnlake.operators.network.components import transfer_components
from txnlake.operators.network.flow_rank import money_flow_rank
from txnlake.operators.network.tracing import trace_fraud_funds

__all__ = ["money_flow_rank", "trace_fraud_funds", "transfer_components"]
