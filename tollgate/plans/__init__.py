"""The trip configuration, the stages of the flow and its queries."""
