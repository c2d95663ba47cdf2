"""Job orchestration: the layered pipeline and the same data model exposed as lazy views."""
