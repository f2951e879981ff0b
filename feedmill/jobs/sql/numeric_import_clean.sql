{{cleaned_quotes}}
