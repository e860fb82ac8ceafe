"""Composed jobs over the retail model: layers, reports, audits and analytics."""
