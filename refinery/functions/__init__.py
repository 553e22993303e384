"""Column expressions that read and reshape raw text cells (see :mod:`refinery.functions.text`)."""
