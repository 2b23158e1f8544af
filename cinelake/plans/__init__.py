"""The jobs: bronze to silver refinement, gold tables, reports and analyses."""
