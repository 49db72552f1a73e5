"""The school-district warehouse, assembled from the generic operators.

Staging extracts of enrollment, attendance, staffing and spending become a
star schema of five dimensions and four facts (``model``), published through
reporting views (``views``), data-quality views (``quality``), constraint
validation (``constraints``), staging profiles (``profiling``), dashboard
datasets (``reports``), further analyses (``insights``) and the build jobs
that write and refresh it all (``refresh``).
"""
