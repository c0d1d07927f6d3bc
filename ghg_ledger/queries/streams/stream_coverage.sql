${coverage_view}
