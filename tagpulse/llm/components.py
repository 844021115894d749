"""Connected components, as the operators of this subpackage use them."""

from tagpulse.operators.components import connected_components

__all__ = ["connected_components"]
