{{level_changes}}
